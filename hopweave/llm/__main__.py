from hopweave.llm.jobs import main

main()

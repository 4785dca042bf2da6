from hopweave.cli import main

main()

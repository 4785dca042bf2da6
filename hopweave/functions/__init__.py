"""Column expressions shared by the jobs. All of them run inside the JVM."""

"""Column expressions for timestamps, numbers and JSON. All of them run inside the JVM."""

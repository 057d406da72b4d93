"""Column expressions for cleaning, type conversion and metrics. All of them run inside the JVM."""

"""Column expressions for strings, timestamps, JSON and search conditions. All of them run inside the JVM."""

"""Column expressions for distances, timestamps and text. All of them run inside the JVM."""

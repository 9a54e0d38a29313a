"""Column expressions for numbers, vectors, timestamps and JSON. All use built-in functions that run in the JVM."""

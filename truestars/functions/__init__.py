"""Column expressions for strings, numbers, timestamps and arrays. All run natively in the JVM."""

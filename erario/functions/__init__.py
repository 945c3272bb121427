"""Column expressions for money, text, years, paths and payloads. All of them run inside the JVM."""

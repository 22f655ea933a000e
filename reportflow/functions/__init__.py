"""Column expressions for text, numbers, dates, sheet cells and JSON. All run inside the JVM."""

"""Column expressions for text, dates, addresses and raw record lines. All run in the JVM."""

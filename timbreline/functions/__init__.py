"""Column expressions for titles, credits and releases. All of them are evaluated inside the JVM."""

"""Column expressions that run in the JVM and don't depend on session time zone or ANSI mode."""

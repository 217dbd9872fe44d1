"""Column expressions. All run in the JVM and are independent of the session time zone."""

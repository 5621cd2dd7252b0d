"""Column expressions. All run inside the JVM, ignore the session time zone and never raise."""

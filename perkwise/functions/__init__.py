"""Column functions that run in the JVM and are independent of the time zone and ANSI mode."""

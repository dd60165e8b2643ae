"""Column expressions. All use only Spark built-in functions and are independent of the session time zone."""

"""Column expressions using only Spark built-in functions. Nulls propagate unless stated otherwise."""

"""Column expressions. Unless noted, a ``str`` argument is a column name or a SQL expression."""

"""Column expressions for delimited fields and free text."""

"""Column expressions for time arithmetic, data cleaning and row-level business rules."""

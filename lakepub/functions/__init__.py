"""Column expressions. Each takes column names or Columns and returns a Column."""

"""Table-agnostic DataFrame operators that take column names and literals as parameters."""

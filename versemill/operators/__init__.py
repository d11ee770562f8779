"""Storage-agnostic table operators that take DataFrames as input."""

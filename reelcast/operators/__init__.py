"""Schema-agnostic table operators that take column names as arguments."""

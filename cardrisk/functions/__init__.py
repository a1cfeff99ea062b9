"""Column names and reusable column expressions."""

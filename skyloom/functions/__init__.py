"""Column expressions shared by the operators: lookups, text, numbers, geometry."""

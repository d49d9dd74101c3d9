"""Column expressions shared by the operators: parsing, stop lists, scores."""

"""Column expressions shared by the operators: validation, vectors, splits, labels."""

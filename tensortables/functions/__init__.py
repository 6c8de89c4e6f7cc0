"""Column expressions and in-task NumPy helpers shared by the operators."""

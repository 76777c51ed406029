"""Column expressions shared by the operators: parsing, labels, names, draws."""

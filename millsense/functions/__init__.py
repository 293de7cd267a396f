"""Column expressions shared by the operators: features, numerics, rules."""

"""Column expressions shared by the settlement operators."""

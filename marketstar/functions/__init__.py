"""Column expressions shared by the star builder, measures and reports."""

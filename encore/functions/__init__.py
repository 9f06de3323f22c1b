"""Column expressions shared by the builders and reports."""

"""Column expressions shared by the readers and reports."""

"""Column expressions shared by the operators: phones, dates and formatting."""

"""Column expressions shared by the operators: names, money, dates and text."""

"""Column expressions shared by the operators: rounding, dates, recoding and measures."""

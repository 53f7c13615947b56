"""Column expressions shared by the operators: text, keys, times, geo and numbers."""

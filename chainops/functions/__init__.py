"""Column expressions shared by the operators: time buckets, text rules, JSON fields."""

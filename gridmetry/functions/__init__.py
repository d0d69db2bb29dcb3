"""Column expressions shared by the operators: calendar fields, exact decimal
arithmetic, the expected-load and weather curves, and the day split."""

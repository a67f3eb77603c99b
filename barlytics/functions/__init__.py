"""Column expressions: clock and calendar, price parsing and levels."""

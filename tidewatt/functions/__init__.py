"""Column expressions shared by every step: instants, local calendar, energy."""

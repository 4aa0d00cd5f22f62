"""Column expressions: symbols, calendars, guarded arithmetic and distributions."""

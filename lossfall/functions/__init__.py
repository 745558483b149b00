"""Column expressions: dates, statuses, movement types and lane slots."""

"""Column expressions: London time, hours, day keys, cutoffs and status counts."""

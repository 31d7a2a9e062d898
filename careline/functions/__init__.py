"""Column expressions: measurement text, unit conversion, clock buckets and join keys."""

"""Column-level building blocks: rounding, text, parsing, periods, lookups and seeded draws."""

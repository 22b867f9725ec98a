"""Column expressions: filter predicates, measures and text parsing."""

"""Column-level building blocks: exact rounding, bank date rules, and the distributed ranked scan."""

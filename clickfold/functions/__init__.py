"""Column expressions: UTC calendar parts, text helpers, segment predicates, value ratios, basket helpers."""

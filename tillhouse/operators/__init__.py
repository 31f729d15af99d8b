"""Domain-agnostic DataFrame operators: deduplication, history tracking, joins and rules."""

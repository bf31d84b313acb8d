"""Domain-agnostic distributed operators for series, joins, graphs and vectors."""

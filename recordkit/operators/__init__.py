"""Generic DataFrame operators: text, aggregates, joins and ordering."""

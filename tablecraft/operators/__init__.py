"""DataFrame operators: merges, versioned tables, ordering, statistics, maintenance, reconciliation, joins, synthetic columns."""

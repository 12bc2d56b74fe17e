"""DataFrame-to-DataFrame operators: version resolution, aggregates, joins, checks."""

"""DataFrame operators: text statistics, grouped aggregates, records, sparse matrices and graphs."""

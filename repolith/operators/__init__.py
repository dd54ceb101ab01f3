"""DataFrame operators: validation, merges, incremental filters, reports, checks."""

"""DataFrame-to-DataFrame operators: joins, aggregates, windows, checks, models."""

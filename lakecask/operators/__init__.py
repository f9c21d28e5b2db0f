"""DataFrame-to-DataFrame operators: checks, aggregates, versions, histories and merges."""

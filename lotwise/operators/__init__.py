"""DataFrame-to-DataFrame operators: document extraction, reconciliation,
deduplication, aggregation, screening and ranking."""

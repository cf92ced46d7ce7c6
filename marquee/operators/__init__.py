"""DataFrame operators: statistics, relational blocks, neighbours and clustering."""

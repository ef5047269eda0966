"""DataFrame operators: aggregation, reshaping, encoding, sampling, metrics."""

"""DataFrame operators: projections, counts, scans and data-quality checks."""

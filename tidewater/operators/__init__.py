"""DataFrame-to-DataFrame steps: dimensions, fact joins, merges, reports and models."""

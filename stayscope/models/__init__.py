"""Statistical and rule-based market models: predictions, indices, clusters and networks."""

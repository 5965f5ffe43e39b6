"""Machine learning on the execution log: causes, risk, clusters, templates and mask suggestions."""

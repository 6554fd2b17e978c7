"""DataFrame operators: campaign analytics, curves, donor features, k-means."""

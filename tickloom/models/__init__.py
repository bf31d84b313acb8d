"""Models trained on tick data: forecasts, clusters, factors and anomaly scores."""

"""The pipeline from provider responses to ticks, and its health checks."""

"""streaming of the air-quality engine."""

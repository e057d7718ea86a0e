"""operators of the air-quality engine."""

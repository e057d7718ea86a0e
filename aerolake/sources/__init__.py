"""sources of the air-quality engine."""

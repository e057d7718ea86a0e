"""functions of the air-quality engine."""

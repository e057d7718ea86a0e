"""plans of the air-quality engine."""

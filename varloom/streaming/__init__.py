"""streaming of the variant engine."""

"""sources of the variant engine."""

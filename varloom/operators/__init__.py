"""operators of the variant engine."""

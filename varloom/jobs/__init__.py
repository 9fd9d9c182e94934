"""jobs of the variant engine."""

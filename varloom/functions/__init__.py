"""functions of the variant engine."""

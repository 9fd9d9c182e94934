"""plans of the variant engine."""

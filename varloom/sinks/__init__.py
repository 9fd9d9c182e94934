"""sinks of the variant engine."""

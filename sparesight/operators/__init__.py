"""DataFrame-to-DataFrame operators, grouped by workflow."""

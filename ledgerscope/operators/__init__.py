"""DataFrame-to-DataFrame steps of the invoice review workflow."""

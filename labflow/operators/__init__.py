"""DataFrame-to-DataFrame operators over the laboratory tables."""

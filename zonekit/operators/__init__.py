"""DataFrame-to-DataFrame operators over capture tables."""

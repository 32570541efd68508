"""DataFrame-to-DataFrame operators of the forecast products."""

"""DataFrame-to-DataFrame transforms. None reads the current time or modifies a stored table."""

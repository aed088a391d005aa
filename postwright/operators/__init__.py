"""DataFrame-to-DataFrame transformations. They never read the system clock or modify a stored table."""

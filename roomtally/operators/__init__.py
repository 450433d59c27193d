"""DataFrame-to-DataFrame transformations. None of them changes a stored table."""

"""DataFrame-to-DataFrame transformations. Writing results is left to the caller."""

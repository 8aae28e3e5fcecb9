"""DataFrame-to-DataFrame transformations. Each handles any number of matches at once."""

"""DataFrame-to-DataFrame transformations. None of them takes an input or output path."""

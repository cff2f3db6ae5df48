"""DataFrame transformations that build the result tables and analyses."""

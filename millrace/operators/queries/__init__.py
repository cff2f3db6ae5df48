"""Small queries that each apply one operator to the extracts, defined next to their equivalent SQL."""

"""Analytics implemented as DataFrame transformations. None of them writes a table."""

"""Storage and maintenance of the bank, stock and crypto tables."""

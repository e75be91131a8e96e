"""DataFrame transformations for valuation and bookkeeping."""

"""DataFrame transformations that build the price and nutrition models and reports."""

"""Domain-independent DataFrame transformations. Results stay exact under key skew."""

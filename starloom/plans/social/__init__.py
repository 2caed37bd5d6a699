"""Tweet reports covering search term matches, top authors, sentiment and coin prices."""

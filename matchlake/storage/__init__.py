"""Storage: the bronze and silver lake layers, and the warehouses for published tables."""

"""Dashboard reports on the catalogue, traffic, sales and customers."""

"""In-depth analyses of shipments, freight spend, service levels, products and customers."""

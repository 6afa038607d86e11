"""Jobs that measure buildings' access to green space. Distances are Euclidean and computed within each city."""

"""Jobs that validate raw map data and transform it into flat tables."""

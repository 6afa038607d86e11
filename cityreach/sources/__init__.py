"""Input tables, stored tables, scratch space and published files."""

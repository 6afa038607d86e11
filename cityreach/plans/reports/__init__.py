"""Jobs that assemble the building results and roll them up to cities, districts and grid cells."""

"""Jobs that measure buildings' access to transit stops, using straight-line distances within each city."""

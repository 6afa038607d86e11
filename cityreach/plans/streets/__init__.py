"""Jobs for street network and walkability analysis."""

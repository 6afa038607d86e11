"""Distributed spatial, graph and ranking algorithms over DataFrames, independent of any specific table schema."""

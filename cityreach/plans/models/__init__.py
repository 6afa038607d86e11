"""Modelling jobs: missing value imputation and neighbourhood clustering."""

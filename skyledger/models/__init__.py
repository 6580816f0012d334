"""Forecasting, clustering and scoring models fitted to the data."""

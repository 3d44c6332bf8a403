"""Sketches and statistical models on the star schema: trends, seasonality, segments, forecasts."""

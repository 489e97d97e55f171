"""Forecasting models trained on harvest and price data."""

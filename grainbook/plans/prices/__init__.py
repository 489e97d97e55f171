"""Commodity price jobs: quotes, trends and harvest valuation."""

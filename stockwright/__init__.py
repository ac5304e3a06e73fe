"""Supply-chain analytics on Spark: forecasts, stock policy, delays, suppliers, freight, baskets."""

__version__ = "0.1.0"

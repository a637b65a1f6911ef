"""Food price and nutrition analytics on Spark.

The package turns landed JSON, spreadsheet and CSV files into typed tables, ranks food
categories by nutrients per dollar, and forecasts retail prices.
"""

__version__ = "0.2.0"

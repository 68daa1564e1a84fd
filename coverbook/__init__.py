"""Premium, claim, loss-ratio and liability analytics for vehicle repair cover, on PySpark."""

__version__ = "0.1.0"

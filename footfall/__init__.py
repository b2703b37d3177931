"""Web and app event analytics on PySpark: from a nested daily export to a star schema and KPIs."""

__version__ = "0.1.0"

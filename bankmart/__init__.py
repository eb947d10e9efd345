"""PySpark jobs for a retail bank's data warehouse and analytics."""

__version__ = "0.1.0"

"""Load, validate, report on and model retail order lines with PySpark."""

__version__ = "0.1.0"

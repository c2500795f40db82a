"""A PySpark warehouse for weekly music charts, catalog lookups and hit prediction."""

__version__ = "0.1.0"

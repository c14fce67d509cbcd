"""Land, load, clean and report on a statistics feed with PySpark."""

__version__ = "0.1.0"

"""A sales, finance, marketing, support and inventory data warehouse built on Spark."""

__version__ = "0.1.0"

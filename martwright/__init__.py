"""Financial, delivery and HR data marts for a consulting firm, built with Spark."""

__version__ = "0.1.0"

"""Spark warehouse jobs for campus attendance, student history and billing."""

__version__ = "0.1.0"

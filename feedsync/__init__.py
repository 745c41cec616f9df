"""Load a feed of procurement notices into a marketing CRM with PySpark, and report on both."""

__version__ = "0.1.0"

"""Turn queued e-commerce analytics events into item-level tables, exports and reports on Spark."""

__version__ = "0.1.0"

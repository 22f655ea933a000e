"""Turn report-style spreadsheets into validated, audited, queryable tables with PySpark."""

__version__ = "0.1.0"

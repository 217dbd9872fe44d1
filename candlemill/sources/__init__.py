"""Data sources and sinks: workbooks, price providers, landed responses and tables."""

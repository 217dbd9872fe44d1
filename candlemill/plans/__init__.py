"""Batch jobs that compose operators and write the resulting tables and reports."""

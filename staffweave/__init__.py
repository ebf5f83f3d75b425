"""Merge the personnel, payroll and benefits records of two companies with Spark."""

__version__ = "0.1.0"

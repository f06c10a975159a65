"""PySpark warehouse jobs, reports and models for e-commerce event logs."""

__version__ = "0.1.0"

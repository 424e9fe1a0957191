"""Flatten a multi-tenant operational database into warehouse tables with Spark."""

__version__ = "0.1.0"

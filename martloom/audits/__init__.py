"""Read-only checks of the source, extracts and warehouse, run before or after a load."""

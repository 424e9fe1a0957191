"""Test data builders and reference implementations used to verify results."""

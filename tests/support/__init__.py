"""Test data, assertion helpers, and slow row-by-row reference implementations for validating Spark results."""

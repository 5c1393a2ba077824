"""Registers the shared pytest fixtures for all test directories."""

pytest_plugins = ["tests.support.fixtures"]

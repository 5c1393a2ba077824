"""Tests for the feedworks library."""

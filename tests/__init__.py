"""Tests for the cityreach library."""

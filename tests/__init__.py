"""Test suite for the gondola library."""

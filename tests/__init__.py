"""Tests for the touchline library."""

"""Tests for the mortgage_risk library."""

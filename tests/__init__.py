"""Tests for the moraine library."""

"""Moraine: a Bronze / Silver / Gold lakehouse for event data with schema drift."""

__version__ = "0.1.0"

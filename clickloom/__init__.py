"""Profile ad impressions and model their click probability on Spark."""

from clickloom.layout import IMPRESSIONS, LINES, Layout

__all__ = ["IMPRESSIONS", "LINES", "Layout"]

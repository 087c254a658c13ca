"""Bounds, rules and predictions learned from the data and from past results."""

"""Reusable DataFrame transformations for loads, sinks and reports."""

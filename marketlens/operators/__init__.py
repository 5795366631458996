"""Reusable DataFrame operators behind the reports and chart datasets."""

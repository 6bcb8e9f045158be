"""Reusable DataFrame operators for the billing jobs."""

"""Metrics, rankings and the JSON extract for the billing report."""

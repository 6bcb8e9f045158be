"""Spark SQL expression builders for strings, dates and monetary amounts.

Expressions are composed as SQL strings so that each is passed to the JVM in a single call. ``Column``
operators cost several calls each, which adds up to seconds over a suite of a hundred checks.
"""

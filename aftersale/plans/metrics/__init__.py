"""Metric views: metrics that are defined once and can be queried at any grain."""

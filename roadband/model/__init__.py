"""Severity model persistence, scoring, training and evaluation metrics."""

"""Whole analyses and jobs assembled from the operators."""

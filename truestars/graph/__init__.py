"""Reviewer-product graph analysis: overlaps, review rings, dense cores and score propagation."""

"""Distributed primitives that scale to large clusters and tolerate heavy key skew."""

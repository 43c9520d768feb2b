"""Joins, running aggregates, rankings and graph algorithms that tolerate heavy key skew."""

"""Operators on ratings: histograms, per-user and per-movie statistics, similarity, models."""

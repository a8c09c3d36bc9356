"""Reusable patterns for scalable jobs: materialization, iteration, skew joins, global ordering."""

"""Composed plans: the analytics reports, the batch stages and the per-query jobs."""

"""Continuous and incremental versions of the feature and scoring jobs."""

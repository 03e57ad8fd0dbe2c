"""Declared schemas, readers and writers for the job's tables."""

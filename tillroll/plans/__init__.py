"""Batch jobs that combine operators with the storage layer."""

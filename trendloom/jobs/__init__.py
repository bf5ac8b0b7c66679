"""Batch jobs that read input folders and write tables."""

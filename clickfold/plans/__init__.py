"""Batch jobs that build, write, refresh and lay out the fact tables."""

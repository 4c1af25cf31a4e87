"""Storing and reloading fitted pipelines."""

"""Runnable jobs: each reads the tables from a folder (or given locations),
runs operators and returns or writes the result."""

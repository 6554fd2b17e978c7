"""Structured Streaming jobs: donation ingest with first-arrival de-duplication,
live campaign totals, day-grain curves, donor features, funding milestones and
the streaming change-log merge."""

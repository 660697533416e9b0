"""Structured Streaming jobs: change-feed counts, latest file contents and
repository snapshots, each restartable from its checkpoint."""

"""Incremental loads that keep tables up to date and resume from checkpoints."""

"""Triggered streaming jobs: each run processes the data added since the last run exactly once, then stops."""

"""Data quality jobs that detect invalid, lost and duplicate events."""

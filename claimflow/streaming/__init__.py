"""Incremental jobs that process available data, stop, and resume from a checkpoint on the next run."""

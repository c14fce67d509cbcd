"""Incremental jobs that resume from a checkpoint, process all new data and stop."""

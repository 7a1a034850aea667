"""Structured Streaming jobs. Each takes streaming DataFrames and returns a writer, so the caller sets the trigger."""

"""Structured Streaming jobs with restartable, exactly-once table writes."""

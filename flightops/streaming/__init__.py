"""Structured Streaming versions of the record, trigger, state and weather jobs."""

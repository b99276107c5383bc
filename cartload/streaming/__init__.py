"""Structured Streaming jobs and shared operators. The entry point is `run.StreamRun`."""

"""Structured Streaming jobs: pair counts as files arrive, live request replies."""

"""Composed jobs: result store, replies, reports, sinks, request-log replay."""

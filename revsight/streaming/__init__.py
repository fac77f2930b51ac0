"""Structured Streaming jobs: scoring, raw-event archive, feature events."""

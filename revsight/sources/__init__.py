"""Readers for the review tables and message topics, and the job sinks."""

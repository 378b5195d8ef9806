"""Structured Streaming jobs: topic transport, lake archiving, raw loading and refreshes."""

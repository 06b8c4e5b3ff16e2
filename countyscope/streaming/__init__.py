"""Incremental (Structured Streaming) form of outage event building."""

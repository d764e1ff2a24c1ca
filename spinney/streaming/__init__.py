"""Structured Streaming jobs that resume after a restart without losing or duplicating rows."""

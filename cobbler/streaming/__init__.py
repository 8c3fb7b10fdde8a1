"""Structured Streaming jobs that keep published results current as inputs land."""

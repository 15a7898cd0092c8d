"""Structured Streaming jobs over landing report files."""

"""Structured Streaming jobs: feature materialisation and continuous scoring."""

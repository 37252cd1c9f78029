"""Structured Streaming jobs: continuous loading from the landing folder and continuous staging."""

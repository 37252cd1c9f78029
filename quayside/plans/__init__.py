"""Composed dataflows: staging, mart, ingestion, publishing, history and reports."""

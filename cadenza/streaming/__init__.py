"""Structured Streaming jobs: continuous bronze ingest, and silver tracks kept current."""

__all__ = []

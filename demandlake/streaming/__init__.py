"""Structured Streaming jobs: continuous extract landing and running demand totals."""

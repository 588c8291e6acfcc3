"""Streaming jobs over the pitch feed."""

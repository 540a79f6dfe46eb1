"""Streaming jobs: executive figures kept current while orders and lines arrive."""

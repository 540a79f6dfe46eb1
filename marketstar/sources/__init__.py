"""Readers for the raw tables and the stored copies of raw and star tables."""

"""Readers for landed data."""

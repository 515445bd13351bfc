"""Helpers for testing jobs against plain SQL statements of what they return."""

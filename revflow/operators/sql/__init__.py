"""Test SQL files, one model per file."""

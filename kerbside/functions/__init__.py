"""Reusable expressions: time arithmetic, JSON and text parsing, distances and statistics."""

"""Data sources and sinks: input tables, output tables and shared scratch storage."""

"""Atomic ingestion of feed responses, network downloads and itinerary files into the raw tables."""

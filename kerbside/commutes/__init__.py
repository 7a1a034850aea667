"""Commute analytics: route lengths, transfer options and observed travel times."""

"""Data quality: model checks, raw JSON audits and collector monitoring."""

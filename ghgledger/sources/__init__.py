"""Scans of the raw tables and CSV import/export of processed tables."""

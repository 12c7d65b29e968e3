"""Data sources: the live CRM API, its recorded request log, and exported tables."""

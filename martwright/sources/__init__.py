"""Ingestion and staging of the raw exports, and storage of results."""

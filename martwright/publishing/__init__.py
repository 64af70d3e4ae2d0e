"""Publish the marts as plain, documented Parquet tables for downstream tools."""

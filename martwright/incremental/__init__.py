"""Incrementally maintained tables that apply corrections and late-arriving rows without a full rebuild."""

"""Readers: raw drop tables, raw CSV/JSON drop files and raw SQL tables."""

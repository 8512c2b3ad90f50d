"""Readers and writers for input tables, raw exports, stage outputs, settings and tables that support upserts."""

"""Readers for the raw exports and sinks for stage tables, reports and models."""

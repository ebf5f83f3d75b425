"""Readers that load source tables and raw files into the standard schema."""

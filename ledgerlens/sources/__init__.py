"""Readers for the input tables and statement files, and the run store."""

"""Readers and writers for the input tables, JSON Lines files, the lookup CSV and stored tables."""

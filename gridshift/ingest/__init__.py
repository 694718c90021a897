"""Ingestion of archived source responses into landing files and then into the raw table."""

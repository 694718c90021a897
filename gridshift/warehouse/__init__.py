"""Warehouse storage and the jobs that build, test and refresh the marts."""

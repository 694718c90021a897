"""Reusable DataFrame operators that avoid processing a hot key or long series in a single task."""

"""Lazy DataFrame plans for the staging layer and marts. This package performs no I/O."""

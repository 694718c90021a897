"""Spark jobs for before/after studies on electricity market time series."""

from gridshift.domain import PHASE_OUT, Study
from gridshift.session import build_session

__all__ = ["PHASE_OUT", "Study", "build_session"]

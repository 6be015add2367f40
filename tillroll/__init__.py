"""Spark jobs for receipt review, product catalog and rebate operations."""

from tillroll.session import build_session
from tillroll.settings import Settings

__all__ = ["Settings", "build_session"]

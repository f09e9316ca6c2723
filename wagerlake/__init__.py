"""Sportsbook analytics on Apache Spark."""

from wagerlake.functions.periods import Period
from wagerlake.session import build_session
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

__all__ = ["Period", "Sportsbook", "Warehouse", "build_session"]

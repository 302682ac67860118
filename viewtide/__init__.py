"""Viewing analytics and service telemetry for a video service, built on Spark."""

from viewtide.session import build_session
from viewtide.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

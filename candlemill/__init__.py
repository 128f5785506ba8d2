"""Price-bar ingestion, features, return forecasts and monitoring on Apache Spark."""

from candlemill.session import build_session
from candlemill.settings import Settings
from candlemill.workspace import Workspace

__all__ = ["Settings", "Workspace", "build_session"]

"""Change data capture on Spark: from change logs to validated tables, history and marts."""

from changemill.lake import Lake
from changemill.session import build_session
from changemill.settings import StreamSettings
from changemill.spec import TableSpec

__all__ = ["Lake", "StreamSettings", "TableSpec", "build_session"]

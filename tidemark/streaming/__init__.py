"""Structured Streaming jobs: landed documents and lake files as they arrive."""

from tidemark.streaming.file_stream import FileLoadStream
from tidemark.streaming.history_stream import LandedHistoryStream

__all__ = ["FileLoadStream", "LandedHistoryStream"]

"""Viewer counts for live broadcasts over HLS, RTMP, Icecast and YouTube, on Apache Spark."""

__version__ = "0.1.0"

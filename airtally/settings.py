"""Per-installation configuration: enabled sources, counting options and time limits."""

from dataclasses import dataclass
from datetime import timedelta

from airtally.schemas import HLS_METHODS, POLLED_SOURCES, SOURCES


@dataclass(frozen=True)
class Settings:
    """Options shared by the batch and streaming jobs.

    Attributes:
        sources: The enabled sources.
        hls_method: Which of the three HLS counting methods is published.
        host: The monitored host named in metric lines. If unset, no lines are written.
        watched_stream: The RTMP stream whose start triggers an early video search.
        strict: Whether a source failure aborts the per-minute job instead of being skipped.
        rtmp_app: The RTMP application that carries broadcasts.
        window: How long a viewer counts as active after a playlist load.
        retention: Retention period for playlist loads, and therefore for IP addresses.
        ttl: How long a snapshot row may be served without being refreshed.
        onset_lookback: Minimum inactivity gap before a stream's reappearance counts as a start.
        onset_recency: How long after a start the stream counts as recently started.
        search_every: Minutes between scheduled video searches, aligned to the top of the hour.
    """

    sources: tuple[str, ...] = SOURCES
    hls_method: str = "uid"
    host: str | None = None
    watched_stream: str | None = None
    strict: bool = False
    rtmp_app: str = "live"
    window: timedelta = timedelta(minutes=1)
    retention: timedelta = timedelta(hours=12)
    ttl: timedelta = timedelta(minutes=10)
    onset_lookback: timedelta = timedelta(minutes=30)
    onset_recency: timedelta = timedelta(minutes=5)
    search_every: int = 20

    def __post_init__(self) -> None:
        if not self.sources or not set(self.sources) <= set(SOURCES):
            raise ValueError(
                f"sources must be one or more of {SOURCES}, not {self.sources}"
            )
        if self.hls_method not in HLS_METHODS:
            raise ValueError(
                f"hls_method must be one of {HLS_METHODS}, not {self.hls_method!r}"
            )
        if min(
            self.window, self.ttl, self.onset_lookback, self.onset_recency
        ) <= timedelta(0):
            raise ValueError("time limits must be positive")
        if self.retention < self.window:
            raise ValueError("retention must cover the window of current viewers")
        if self.search_every < 1:
            raise ValueError("search_every must be at least one minute")

    @property
    def polled_sources(self) -> list[str]:
        """The enabled sources whose counts come from polled status responses."""
        return [source for source in POLLED_SOURCES if source in self.sources]


DEFAULT_SETTINGS = Settings()

"""Frozen settings objects; defaults are the monitoring application's values."""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd


@dataclass(frozen=True)
class WindowSpec:
    """Sliding event-time windows, aligned to the Unix epoch, half-open."""

    size_s: int = 30
    slide_s: int = 5

    def __post_init__(self) -> None:
        if self.size_s <= 0 or self.slide_s <= 0:
            raise ValueError("window size and slide must be positive")

    @property
    def pane_s(self) -> int:
        """Largest bucket that tiles both size and slide: every window is a union of panes."""
        return gcd(self.size_s, self.slide_s)

    @property
    def size_us(self) -> int:
        return self.size_s * 1_000_000

    @property
    def slide_us(self) -> int:
        return self.slide_s * 1_000_000

    @property
    def pane_us(self) -> int:
        return self.pane_s * 1_000_000

    @property
    def duration(self) -> str:
        return f"{self.size_s} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_s} seconds"


DEFAULT_WINDOW = WindowSpec()
TUMBLING_30 = WindowSpec(30, 30)


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds; every comparison in the rule table is strict."""

    min_beats: int = 3
    brady_severe: float = 40.0
    brady: float = 60.0
    tachy_severe: float = 150.0
    tachy: float = 100.0
    rr_high: float = 100.0
    rr: float = 50.0


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class StreamSettings:
    """Cadence and limits of the detection stream."""

    watermark_delay: str = "15 seconds"
    trigger_interval: str = "10 seconds"
    max_rows_per_batch: int = 50_000

    @property
    def delay_us(self) -> int:
        """The watermark delay in microseconds."""
        amount, unit = self.watermark_delay.split()
        return int(amount) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60}[unit] * 1_000_000


DEFAULT_STREAM = StreamSettings()

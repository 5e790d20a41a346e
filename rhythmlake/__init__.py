"""rhythmlake: cardiac waveform analytics on Spark DataFrames.

Turns device messages and annotated two-lead recordings into per-patient
30 s sliding-window features, classifies each window with an explainable
ten-rule table, and produces alert, audit, daily-report, monitoring and
exploration datasets. The same DataFrame transforms serve batch jobs and
Structured Streaming queries. Intended for data analysis, not clinical use.
"""

from rhythmlake.config import Thresholds, WindowSpec

__all__ = ["Thresholds", "WindowSpec"]

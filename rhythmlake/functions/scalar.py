"""Scalar column expressions. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rhythmlake.functions import symbols

MAX_DOUBLE = sys.float_info.max
MICROS_PER_DAY = 86_400_000_000


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Map lookup; null when the key is null or absent."""
    items: list[Column] = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*items), key)


def long_label(symbol: Column) -> Column:
    """Long label of a symbol; '' for unknown, empty or null symbols."""
    return F.coalesce(lookup(symbols.LONG_LABELS, symbol), F.lit(""))


def short_label(symbol: Column) -> Column:
    """Short label of a symbol; unknown symbols label themselves."""
    return F.coalesce(lookup(symbols.SHORT_LABELS, symbol), symbol)


def arrhythmia_flag(symbol: Column) -> Column:
    """True for symbols flagged arrhythmic; false for others, '' and null."""
    return F.coalesce(symbol.isin(*symbols.ARRHYTHMIA_SYMBOLS), F.lit(False))


def marker_class(symbol: Column) -> Column:
    out = F.lit("normal")
    for sym, cls in symbols.MARKER_CLASSES.items():
        out = F.when(symbol == F.lit(sym), F.lit(cls)).otherwise(out)
    return out


def clean_amplitude(x: Column) -> Column:
    """NaN becomes 0.0, +/-infinity the largest finite double of that sign, null stays null."""
    return (
        F.when(F.isnan(x), F.lit(0.0))
        .when(x == F.lit(float("inf")), F.lit(MAX_DOUBLE))
        .when(x == F.lit(float("-inf")), F.lit(-MAX_DOUBLE))
        .otherwise(x)
    )


def device_id(patient_id: Column) -> Column:
    return F.concat(F.lit("wearable_"), patient_id)


def sample_micros(base_us: Column, sample_index: Column, sampling_rate: Column) -> Column:
    """Epoch microseconds of a sample: base + round(index * 1e6 / rate)."""
    offset = F.round(sample_index.cast("double") * F.lit(1_000_000.0) / sampling_rate.cast("double"))
    return base_us + offset.cast("long")


def iso_utc(ts: Column) -> Column:
    """ISO-8601 with six fraction digits and '+00:00'; the session zone must be UTC."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def heart_rate(beats: Column, window_s: int) -> Column:
    """Beats per minute over a window of the given length, to one decimal."""
    return F.round(beats.cast("double") * F.lit(60.0) / F.lit(float(window_s)), 1)


def variability_proxy(std_channel_0: Column) -> Column:
    """rr_std_ms: amplitude standard deviation x 100, two decimals, half up.

    Despite its name this holds no beat-timing information; it is a spread-of-
    amplitude proxy kept for compatibility with the stored tables.
    """
    return F.round(std_channel_0 * F.lit(100.0), 2)


def symbols_in(csv: Column, wanted: Sequence[str]) -> Column:
    """Whole-token test: does the comma-joined list contain any wanted symbol?"""
    tokens = F.split(F.coalesce(csv, F.lit("")), ",")
    return F.arrays_overlap(tokens, F.array(*[F.lit(s) for s in wanted]))


def chars_in(csv: Column, wanted: Sequence[str]) -> Column:
    """Character-containment test, case-sensitive; null input gives null."""
    out = None
    for s in wanted:
        c = csv.contains(s)
        out = c if out is None else (out | c)
    return out

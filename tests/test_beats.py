"""Beats found in signals and put in order, with chunk edges in awkward places. All signals and marks are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rhythmlake.functions.symbols import BEAT_SYMBOLS
from rhythmlake.operators import beats
from rhythmlake.operators.ordered import with_previous
from rhythmlake.plans import recordings
from tests.conftest import data_dir

RATE = 100


def heartbeat(peaks, size, seed=1):
    """Noise with a sharp rise and slow fall at each peak."""
    x = np.random.default_rng(seed).normal(0, 0.02, size)
    for peak in peaks:
        n = min(20, size - peak)
        x[peak : peak + n] += np.exp(-np.arange(n) / 5)
    return x


def matched(true, found, within):
    """Pairs of true and found beats at most ``within`` apart, one to one; both in order."""
    i = j = n = 0
    while i < len(true) and j < len(found):
        if abs(true[i] - found[j]) <= within:
            n, i, j = n + 1, i + 1, j + 1
        elif true[i] < found[j]:
            i += 1
        else:
            j += 1
    return n


def test_beats_at_chunk_edges_are_found_once(spark):
    size = 200 * RATE
    edges = [k * beats.CHUNK_S * RATE + shift for k, shift in ((1, -1), (2, 0), (3, 2))]
    peaks = sorted({*edges, *[p for p in range(50, size, 83) if min(abs(p - e) for e in edges) > 60]})
    x = heartbeat(peaks, size)
    rows = [("P1", i, float(v), None) for i, v in enumerate(x)]
    # Stored twice, in any order, with an artefact and a gap.
    rows += rows[:3000] + [("P1", 7000, math.nan, math.inf), ("none", 5, 1.0, 1.0)]
    del rows[10100:10110]
    random.Random(2).shuffle(rows)
    signals = spark.createDataFrame(rows, "patient_id string, sample_index long, channel_0 double, channel_1 double")
    records = spark.createDataFrame([("P1", RATE)], "patient_id string, sampling_rate int")
    found = sorted((r.sample_index, r.time_s) for r in beats.detect_beats(signals, records).collect())
    assert [i for i, _ in found] == pytest.approx(peaks, abs=3)
    assert all(t == i / RATE for i, t in found)
    assert beats.detect_beats(signals.limit(0), records).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_beats_found_in_stored_signals(spark, folder):
    """At least nine of ten marked beats are found, and nine of ten found beats are marked."""
    tables = data_dir(folder)
    last = {r.patient_id: r.last for r in recordings.signals(spark, tables).groupBy("patient_id").agg(F.max("sample_index").alias("last")).collect()}
    rates = {r.patient_id: r.sampling_rate for r in recordings.records(spark, tables).collect()}
    long = [p for p in rates if last.get(p, 0) >= 10 * rates[p]]
    marks = recordings.annotations(spark, tables).where(F.col("symbol").isin(*BEAT_SYMBOLS)).select("patient_id", "sample_index").distinct().collect()
    found = recordings.beat_detection(spark, tables).collect()
    times = lambda rows, p: sorted(r.sample_index / rates[p] for r in rows if r.patient_id == p and r.sample_index <= last[p])
    pairs = [(times(marks, p), times(found, p)) for p in long]
    right = sum(matched(true, seen, 0.15) for true, seen in pairs)
    assert right >= 0.9 * sum(len(true) for true, _ in pairs)
    assert right >= 0.9 * sum(len(seen) for _, seen in pairs)


@pytest.mark.parametrize("chunk", [3, 50, 10**6])
def test_runs_cross_chunk_edges(spark, monkeypatch, chunk):
    monkeypatch.setattr(beats, "CHUNK_SAMPLES", chunk)
    chosen = random.Random(chunk)
    marks = {p: sorted(chosen.sample(range(400), 120)) for p in ("P1", "P2")}
    rows = [(p, i, RATE, chosen.choice(["ventricular", "ventricular", "atrial", "other"])) for p in marks for i in marks[p]]
    want = []
    for p, i, _, origin in rows:
        if want and want[-1][:2] == [p, origin]:
            want[-1][3:] = [i, want[-1][4] + 1]
        else:
            want.append([p, origin, i, i, 1])
    made = beats.beat_runs(spark.createDataFrame(rows, "patient_id string, sample_index long, sampling_rate int, origin string"))
    assert sorted([r.patient_id, r.origin, r.start_index, r.end_index, r.beats] for r in made.collect()) == sorted(want)
    ectopic = beats.ectopic_runs(made)
    assert ectopic.agg(F.sum("beats")).first()[0] == sum(r[3] != "other" for r in rows)
    assert ectopic.where("(beats = 1) != (rate_bpm is null)").count() == 0


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_previous_row_over_chunk_edges(spark, chunk):
    places = {"a": [-3, 0, 1, 40, 41, 300], "b": [5]}
    rows = spark.createDataFrame([(k, i, str(i)) for k in places for i in places[k]], "k string, i long, name string")
    found = {(r.k, r.i): r.previous and tuple(r.previous) for r in with_previous(rows, "k", "i", ["name"], chunk).collect()}
    assert found == {(k, i): (before, str(before)) if before is not None else None for k in places for before, i in zip([None, *places[k]], places[k])}


def test_strips_are_complete(spark):
    runs = spark.createDataFrame([("P1", "atrial", 10, 12, 2, 4), ("P1", "other", 20, 20, 1, 4), ("P2", "ventricular", 3, 3, 1, 4)],
                                 "patient_id string, origin string, start_index long, end_index long, beats long, sampling_rate int")
    rows = [("P1", i, i / 10, -i / 10) for i in range(8, 14)] + [("P1", 9, 0.5, math.nan), ("P1", 10, math.inf, 2.0)]
    signals = spark.createDataFrame(rows, "patient_id string, sample_index long, channel_0 double, channel_1 double")
    found = {r.patient_id: r for r in beats.ectopic_strips(runs, signals, lead_in_s=1, length_s=2).collect()}
    assert found["P1"].strip_start == 6 and found["P2"].strip_start == -1
    assert found["P1"].channel_0 == [None, None, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3]
    assert found["P1"].channel_1 == [None, None, -0.8, -0.9, 2.0, -1.1, -1.2, -1.3]
    assert found["P2"].channel_0 == [None] * 8


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ventricular_beats_are_recognised(spark, folder):
    """At least 85 % of the beats marked ventricular are recognised, and 85 % of those recognised are marked."""
    tables = data_dir(folder)
    marks = beats.annotated_beats(recordings.annotations(spark, tables), recordings.records(spark, tables))
    stored = recordings.signals(spark, tables).select("patient_id", "sample_index").distinct()
    truth = {(r.patient_id, r.sample_index): r.origin == "ventricular" for r in marks.join(stored, ["patient_id", "sample_index"]).collect()}
    rows = recordings.ventricular_beats(spark, tables).collect()
    found = {(r.patient_id, r.sample_index): r.is_ventricular for r in rows}
    assert len(rows) == len(found) and set(found) == set(truth)
    right = sum(found[k] and truth[k] for k in truth)
    assert right >= 0.85 * sum(truth.values()) and right >= 0.85 * sum(found.values())


def test_ventricular_shape_in_made_signals(spark):
    size, peaks, wide = 40 * RATE, list(range(30, 3990, 80)), {190, 1070, 2030, 3950}
    x = heartbeat(peaks, size)
    for p in wide:
        x[p : p + 12] += 1.5
    rows = [("P1", i, float(v), math.nan) for i, v in enumerate(x) if i != peaks[5]]
    rows += rows[100:900] + [("P1", peaks[7] + 1, math.inf, None), ("empty", 5, None, math.nan)]
    random.Random(3).shuffle(rows)
    signals = spark.createDataFrame(rows, "patient_id string, sample_index long, channel_0 double, channel_1 double")
    marks = spark.createDataFrame([("P1", p, RATE) for p in peaks] + [("empty", 5, RATE), ("gone", 5, RATE)], "patient_id string, sample_index long, sampling_rate int")
    found = {(r.patient_id, r.sample_index): r.is_ventricular for r in beats.ventricular_beats(marks, signals).collect()}
    assert found == {("P1", p): p in wide for p in peaks if p != peaks[5]} | {("empty", 5): False}
    assert beats.ventricular_beats(marks, signals.limit(0)).count() == 0

"""Risk-controlled text rules, periodic runs and conversation repair, against plain versions. All texts and turns are made up."""

import random
import re
from collections import Counter
from functools import cache
from math import comb

import pytest
from pyspark.sql import functions as F

from rhythmlake.llm import conversation_repair, periodic_runs, risk_rules

WHITE_SPACE = " \t\n\x0b\x0c\r"
ODD_TEXTS = [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 40, "No stop\nNo stop\n\nNo stop ", "é ü\x0bß # $ <b>", "a b c d e f\n" * 9]


def odd_documents(spark):
    """Null and repeated ids, repeated rows, and columns named like the operators' own."""
    rows = [(None if i % 7 == 3 else i % 8, t, "x", 1, "en") for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int, lang string")


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    passages = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {p for p, n in Counter(passages).items() if n > 1}
    repeated = {i + k for i, p in enumerate(passages) if p in twice for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_figures(spark):
    chosen = random.Random(3)
    texts = ODD_TEXTS + ["".join(chosen.choice("ab #\n\t") for _ in range(chosen.randrange(200))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", risk_rules.measure(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in found} == {i: plain_figures(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("risk", [0.01, 0.2])
def test_binomial_tail_is_exact(spark, risk):
    cases = [(n, k) for n in (1, 5, 60, 400, 3000) for k in (0, 1, 2, 7, 25) if k < n * risk]
    found = spark.createDataFrame(cases, "n long, k long").select("n", "k", risk_rules.binomial_tail(F.col("n"), F.col("k"), risk).alias("p")).collect()
    for r in found:
        assert r.p == pytest.approx(sum(comb(r.n, i) * risk**i * (1 - risk) ** (r.n - i) for i in range(r.k + 1)), rel=1e-9)


def test_cutoffs_keep_good_texts(spark):
    """Symbols tell poor texts apart, long words don't; the small stratum can't prove anything."""
    chosen = random.Random(5)
    rows = []
    for i in range(9000):
        good = i % 3 > 0
        stratum = "few" if i % 100 == 0 else "many"
        rows.append((stratum, {"symbols": chosen.uniform(0, 0.06) if good else chosen.uniform(0, 0.4), "word_length": chosen.uniform(0, 0.2)}, good))
    labelled = spark.createDataFrame(rows, "stratum string, shares map<string, double>, good boolean")
    found = {r.stratum: r.cutoffs for r in risk_rules.choose_cutoffs(labelled).collect()}
    assert list(found) == ["many"] and list(found["many"]) == ["symbols"]
    good = [r[1]["symbols"] for r in rows if r[2]]
    assert sum(x > found["many"]["symbols"] for x in good) <= risk_rules.RISK * len(good)
    assert found["many"]["symbols"] < 0.1


def test_every_stratum_gets_cutoffs(spark):
    """However many strata there are, each one that can prove a cutoff has it."""
    strata = 1100
    rows = spark.range(strata * 60).select(
        (F.col("id") % strata).cast("string").alias("stratum"),
        F.create_map(F.lit("symbols"), F.when(F.col("id") < strata, 0.3).otherwise(0.0)).alias("shares"),
        (F.col("id") >= strata).alias("good"),
    )
    assert risk_rules.choose_cutoffs(rows, risk=0.96).count() == strata


def test_judging_odd_documents(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(0, 1), (0, 0), (None, 1), (1, None)], "doc_id long, label int")
    for given in (labels, labels.limit(0)):
        found = risk_rules.judge(docs, given, keep=docs.columns).collect()
        assert len(found) == docs.count() and all(r.rejected_by == [] for r in found)
        for r in found:
            n, _, _, _, repeated = plain_figures(r.row.text)
            assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)
    assert risk_rules.judge(docs.limit(0), labels).count() == 0


def plain_runs(words, least=12):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length, run = at + period - start, words[start : at + period]
            if length >= max(least, 2 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, length, period))
            at = max(at, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_in_texts(spark):
    chosen = random.Random(2)
    texts = list(ODD_TEXTS)
    for i in range(400):
        words = [chosen.choice("abc"[: 1 + i % 3]) for _ in range(chosen.randrange(60))]
        at, period = chosen.randrange(len(words) + 1), chosen.randrange(1, 12)
        texts.append(" ".join(words[:at] + (words[at : at + period] * 60)[: len(words) - at]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.row.doc_id: r for r in periodic_runs.periodic_runs(docs, docs.columns).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        cut = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in cut)


def test_runs_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert periodic_runs.periodic_runs(docs, docs.columns).count() == docs.count()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def plain_repair(turns):
    """The least cost and its first audit, by trying everything."""
    faults, seen = [], set()
    for turn in turns:
        words = turn[1].strip(WHITE_SPACE)
        faults.append("blank" if not words else "duplicate" if turn in seen else None if words[-1] in ".!?" else "truncated")
        seen.add(turn)
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @cache
    def best(at, state, inserted):
        found = [(0, "")] if at == len(turns) and state in ("", "a") else []
        more = lambda cost, edit, rest: found.append((cost + rest[0], edit + rest[1]))
        for role in "ua":
            if role in follows[state] and inserted < 3:
                more(5, "I", best(at, role, inserted + 1))
        if at < len(turns):
            more(2, "D", best(at + 1, state, 0))
            if faults[at] in (None, "truncated"):
                extra = 5 if faults[at] else 0
                if turns[at][0][0] in follows[state]:
                    more(extra, "K", best(at + 1, turns[at][0][0], 0))
                for role in "ua":
                    if role in follows[state]:
                        more(1 + extra, "R", best(at + 1, role, 0))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("held", [256, 3])
def test_cheapest_repair(monkeypatch, held):
    monkeypatch.setattr(conversation_repair, "HELD_TURNS", held)
    chosen = random.Random(1)
    for _ in range(1500):
        turns = []
        for i in range(chosen.randrange(14)):
            role = chosen.choice(["user", "assistant", "system", "tool", ["user", "assistant"][i % 2]])
            turns.append((role, chosen.choice([f"Yes {i}.", f"Cut {i}", " ", f"Oh {i}!", "Same."])))
        repair, edits = conversation_repair.Repair(), []
        for i, turn in enumerate(turns):
            repair.add(i, *turn)
            edits += repair.settled()
        edits += repair.finish()
        assert (sum(e[-1] for e in edits), "".join(e[0] for e in edits)) == plain_repair(tuple(turns))
        assert re.fullmatch("(s?(ua)+)?", "".join(e[4][0] for e in edits if e[0] != "D"))


def test_audits_with_colliding_hashes_are_compared_by_their_edits():
    for first, second in (("KKD", "KRK"), ("DKK", "IKK"), ("KD", "KK")):
        audits = []
        for text in (first, second):
            node = conversation_repair.Audit(None)
            for edit in text:
                node = conversation_repair.Audit(node, edit)
                node.hash = 7
            audits.append(node)
        assert conversation_repair.comes_first(*audits) and not conversation_repair.comes_first(*audits[::-1])


def test_repair_of_odd_conversations(spark):
    turns = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."),
        (2, None, None, "Who speaks?"), (2, 5, "assistant", None), (None, 1, "user", "No id."), (3, 1, "user", ""),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, edit string")
    found = {}
    for r in conversation_repair.repair_conversations(rows).collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert found[1] == [("K", "user", "Hello?"), ("K", "assistant", "Hi."), ("D", None, None)]
    assert found[2] == [("D", None, None)] * 2
    assert found[None] == found[3] == [("D", None, None)]
    assert conversation_repair.repair_conversations(rows.limit(0)).count() == 0

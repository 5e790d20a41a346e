"""Rejects poor texts by cutoffs that hold the share of good texts rejected below a limit.

Four shares describe each text: symbols among its characters, repeated lines and
repeated passages among its words, and the length of its words. A share above its
cutoff rejects the text. Labelled texts decide the cutoffs, in each stratum of the
corpus (by language, say) for itself. Cutoffs are tried from lenient to strict, and
one is allowed only as long as an exact binomial test rules out that it rejects more
good texts than the limit. The tests of all strata and rules share one chance of
error, so with the stated confidence no stratum loses more good texts than allowed.
Of the allowed cutoffs the most useful one is taken; a stratum with too few labelled
texts to prove anything has none, and all its texts stay.

Everything is built from Spark's own functions. Words are what white space divides.
A null text has no words; a text without words has all shares 0. Copies of a text
count once among the labelled ones. A long text's words are held in memory at once, at
some ten times its size. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rhythmlake.session import run_dir
from rhythmlake.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Texts with fewer words, or with more than so many hundredths of their words in repeated passages, always go.
LEAST_WORDS, MOST_REPEATED = 10, 20
PASSAGE_WORDS = 5
#: The largest share of good texts that all cutoffs of a stratum together may reject, and the chance that any stratum exceeds it.
RISK, ERROR = 0.05, 0.05
#: Cutoffs to try: each is this part of the one before.
HIGHEST, STEP, LEVELS = 0.5, 0.8, 21
#: A good text rejected weighs as much as so many poor ones.
GOOD_WEIGHT = 10.0
RULES = ("symbols", "repeated_lines", "repeated_words", "word_length")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in passages of five words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        def from_sorted(found: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(found, k)["hash"] == x["hash"], F.lit(False))
            repeated = F.filter(found, lambda x, k: same(x, k - 1) | same(x, k + 1))
            starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
            # Each passage adds the words that the one before doesn't reach.
            first = F.struct(F.lit(0).alias("n"), F.lit(-PASSAGE_WORDS).alias("last"))
            add = lambda sums, at: F.struct((sums["n"] + F.least(F.lit(PASSAGE_WORDS), at - sums["last"])).alias("n"), at.alias("last"))
            return F.aggregate(starts, first, add, lambda sums: sums["n"])

        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(F.sort_array(placed), from_sorted)).otherwise(0)

    last = F.size(words) - PASSAGE_WORDS
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(PASSAGE_WORDS)]))
    return F.when(last > 0, _let(hashes, covered)).otherwise(0)


def measure(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce(text, F.lit(""))
    without = lambda value, chars: F.length(F.translate(value, chars, ""))
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, WHITE_SPACE) > 0)
    from_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    return _let(
        from_words,
        lambda w: F.struct(
            w["n"].cast("long").alias("n_words"),
            without(text, WHITE_SPACE).cast("long").alias("word_chars"),
            (F.length(text) - without(text, SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("long").alias("n_dup_lines"),
            w["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )


def _shares() -> Column:
    """The text's figure for each of ``RULES``, as a map."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    values = [share("n_symbols", "word_chars"), share("n_dup_lines", "n_words"), share("n_repeat_words", "n_words"), share("word_chars", "n_words") / 100]
    return F.create_map(*[x for rule, value in zip(RULES, values) for x in (F.lit(rule), value)])


def _base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """By Stirling's series, taken ten steps higher, where it is exact to the last digits."""
    x = n + F.lit(11.0)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5.0)))
    passed = F.log(n + 1.0)
    for k in range(2, 11):
        passed = passed + F.log(n + float(k))
    return series - passed


def binomial_tail(n: Column, k: Column, risk: float) -> Column:
    """The chance of at most ``k`` hits among ``n`` trials with a hit's chance of ``risk``; 1 above the expected number.

    Terms are summed downwards from ``k``, each from the one before. They shrink
    quickly; what is behind the 5000th is added as a bound that is never too small.
    """
    n, k = n.cast("double"), k.cast("double")
    odds = risk / (1 - risk)
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(risk)) + (n - k) * F.log(F.lit(1 - risk)))
    begin = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(sums: Column, j: Column) -> Column:
        term = sums["term"] * (k - j + 1) / ((n - k + j) * odds)
        return F.struct(term.alias("term"), (sums["sum"] + term).alias("sum"))

    steps = F.least(k, F.lit(5000.0)).cast("int")
    counted = F.aggregate(F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")), begin, add, lambda sums: sums["sum"] + sums["term"] * (k - steps))
    return F.when(k >= n * risk, F.lit(1.0)).otherwise(F.least(F.lit(1.0), top * counted))


def choose_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum`` and ``cutoffs``, a map from each rule that has an allowed cutoff in the stratum to this cutoff.

    ``labelled`` has ``stratum``, ``shares`` (a map from rules to figures) and ``good`` (boolean).
    """
    levels = F.array(*[F.lit(HIGHEST * STEP**j) for j in range(LEVELS)])
    each = labelled.select("stratum", "good", F.explode("shares").alias("rule", "share"))
    # The first, most lenient cutoff that rejects the text; one behind the last if none does.
    each = each.withColumn("level", LEVELS - F.size(F.filter(levels, lambda cutoff: F.col("share") > cutoff)))
    counts = each.groupBy("stratum", "rule", "level").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"))
    all_levels = each.select("stratum", "rule").distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    counts = all_levels.join(counts, ["stratum", "rule", "level"], "left").fillna(0, ["good", "poor"])
    # At most LEVELS + 1 rows for each stratum and rule.
    rule = Window.partitionBy("stratum", "rule")
    upto = rule.orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.select(
        "stratum", "rule", "level",
        *[F.sum(c).over(rule).alias(f"all_{c}") for c in ("good", "poor")],
        *[F.sum(c).over(upto).alias(f"lost_{c}") for c in ("good", "poor")],
    )
    tests = each.agg(F.count_distinct("stratum") * len(RULES)).scalar()
    chance = F.max(binomial_tail(F.col("all_good"), F.col("lost_good"), risk / len(RULES))).over(upto)
    use = F.try_divide("lost_poor", "all_poor") - GOOD_WEIGHT * F.try_divide("lost_good", "all_good")
    allowed = counts.withColumn("chance", chance).withColumn("use", use).where(
        (F.col("level") < LEVELS) & (F.col("chance") <= error / tests) & (F.col("use") > 0)
    )
    best = allowed.groupBy("stratum", "rule").agg(F.max(F.struct("use", (-F.col("level")).alias("lenient"))).alias("best"))
    cutoff = F.get(levels, -F.col("best.lenient"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", cutoff.alias("cutoff")))).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns as ``row``, its figures, ``base_failed``, and ``rejected_by``: the rules it breaks.

    ``labels`` has ``doc_id`` and ``label`` (1: good). The figures are stored in the
    shared folder once, as both the choice of cutoffs and the verdicts need them.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        docs["doc_id"].alias("doc_id"),
        F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64(docs["text"]).alias("content"),
        measure(docs["text"]).alias("figures"),
    )
    path = run_dir(spark, "text_figures")
    source.write.parquet(path)
    measured = spark.read.schema(source.schema).parquet(path).select("row", "doc_id", "stratum", "content", "figures.*").withColumn("shares", _shares())
    labels = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    known = measured.where(~_base_failed()).select("doc_id", "stratum", "content", "shares").join(labels, "doc_id")
    known = known.groupBy("stratum", "content").agg(F.first("shares").alias("shares"), (F.max("label") == 1).alias("good"))
    # Few rows: only a stratum with some hundred different labelled texts can prove a cutoff.
    judged = measured.join(F.broadcast(choose_cutoffs(known)), "stratum", "left")
    broken = F.filter(F.array(*[F.lit(r) for r in RULES]), lambda rule: F.coalesce(F.try_element_at("shares", rule) > F.try_element_at("cutoffs", rule), F.lit(False)))
    return judged.select("row", *source.schema["figures"].dataType.names, _base_failed().alias("base_failed"), broken.alias("rejected_by"))


def text_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the fixed rules and the cutoffs that labelled documents of their language allow."""
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    found = judge(read_table(spark, tables, "documents"), labels)
    kept = ~F.col("base_failed") & (F.size("rejected_by") == 0)
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "rejected_by")

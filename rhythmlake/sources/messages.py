"""Device messages: decoding broker rows into typed samples, quarantining the
rows that cannot be decoded, and encoding samples back into messages.

Decoding is one ``from_json`` per row, so it works unchanged on batch and
streaming frames and stays JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.schemas import MESSAGE_FIELD_NAMES, MESSAGE_FIELDS

PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
# An ISO-8601 date-time with an explicit offset: '+hh:mm' or 'Z', fraction optional.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

MALFORMED = "malformed"
BAD_TIMESTAMP = "bad_timestamp"


def _parse_schema(fields: Sequence[str]) -> T.StructType:
    wanted = set(fields) | {"timestamp"}
    return T.StructType([f for f in MESSAGE_FIELDS.fields if f.name in wanted])


def _parse_marked(text: Column, schema: T.StructType) -> Column:
    """A message's text parsed as the first element of an array, whose second names the text's length.

    The parser ignores what follows the first value. Only if both elements come out,
    and no others, nothing in the text closed or lengthened the array.
    """
    array = F.concat(F.lit("["), text, F.lit(',{"_length":'), F.octet_length(text).cast("string"), F.lit("}]"))
    marked = T.StructType([*schema.fields, T.StructField("_length", T.IntegerType())])
    return F.from_json(array, T.ArrayType(marked), PARSE_OPTIONS)


def _single_object(elements: str, text: str) -> Column:
    """The message's object; null if its text isn't one complete object."""
    whole = (F.size(elements) == 2) & (F.get(elements, 1)["_length"] == F.octet_length(text))
    return F.when(whole, F.get(elements, 0))


def _field(field: T.StructField) -> Column:
    """A parsed field; the parser also reads quoted "NaN" or "INF" as numbers, which are text here."""
    value = F.col(f"_m.{field.name}")
    if not isinstance(field.dataType, T.DoubleType):
        return value.alias(field.name)
    finite = F.abs(value) < F.lit(float("inf"))
    # Only the message's own fields count, so objects within it are taken out first, the innermost before the outer.
    own = F.regexp_extract("_raw", r"(?s)^\s*\{(.*)\}\s*$", 1)
    for _ in range(3):
        own = F.regexp_replace(own, r"\{[^{}]*\}", "0")
    quoted = own.rlike(rf'"{field.name}"\s*:\s*"')
    return F.when(finite | ~quoted, value).alias(field.name)


def parse_event_time(ts_text: Column) -> Column:
    """Event time of an ISO-8601 string with offset; null for anything else."""
    return F.when(ts_text.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(ts_text))


def classify_messages(
    raw: DataFrame, fields: Sequence[str] | None = None, broker: Sequence[str] = ("partition", "offset")
) -> DataFrame:
    """Parse every broker row once and attach a rejection reason.

    Adds the requested message fields (default: all ten), ``event_time`` and
    ``reject_reason`` (null for rows that decode). A field that is absent,
    null or of the wrong type becomes null without rejecting the row (a text
    field keeps a value of another type as its JSON text); only a value that is
    not one complete UTF-8 JSON object ('malformed') or a missing or invalid
    timestamp ('bad_timestamp') rejects it. The ``broker`` columns
    are kept when present.
    """
    names = list(fields) if fields is not None else list(MESSAGE_FIELD_NAMES)
    text = raw["value"].cast("string")
    keep = [c for c in broker if c in raw.columns]
    # Parse once: exploding a one-element array materialises the parsed objects,
    # so filters on them are not pushed below the parse (which would repeat it).
    once = F.explode(F.array(F.struct(text.alias("_raw"), _parse_marked(text, _parse_schema(names)).alias("_elements"))))
    df = raw.select(*keep, once.alias("_p")).select(
        *keep, "_p._raw", _single_object("_p._elements", "_p._raw").alias("_m")
    )
    malformed = F.col("_m").isNull() | ~F.is_valid_utf8(F.col("_raw"))
    event_time = parse_event_time(F.col("_m.timestamp"))
    df = df.withColumn("event_time", event_time).withColumn(
        "reject_reason",
        F.when(malformed, F.lit(MALFORMED)).when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP)),
    )
    return df.select(*keep, *[_field(MESSAGE_FIELDS[n]) for n in names], "_raw", "event_time", "reject_reason")


def decode_messages(raw: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Typed sample rows with ``event_time``; undecodable or untimed rows are dropped.

    Strings are kept exactly (no trimming), repeated messages stay repeated,
    and a JSON NaN amplitude stays NaN.
    """
    names = list(fields) if fields is not None else list(MESSAGE_FIELD_NAMES)
    return classify_messages(raw, names).where(F.col("reject_reason").isNull()).select(*names, "event_time")


def decode_messages_with_position(raw: DataFrame) -> DataFrame:
    """Decoded rows that keep the broker ``partition`` and ``offset`` of their message."""
    return (
        classify_messages(raw)
        .where(F.col("reject_reason").isNull())
        .select("partition", "offset", *MESSAGE_FIELD_NAMES, "event_time")
    )


def rejected_messages(raw: DataFrame) -> DataFrame:
    """The rows decoding drops, with their reason and the raw text, keyed by broker position.

    Decoded rows and these rows together account for every input row once.
    """
    return (
        classify_messages(raw, ["timestamp"])
        .where(F.col("reject_reason").isNotNull())
        .select("partition", "offset", F.col("reject_reason").alias("reason"), F.col("_raw").alias("raw"))
    )


def encode_messages(samples: DataFrame) -> DataFrame:
    """Add ``key`` (patient id as UTF-8, null when empty) and ``value`` (UTF-8 JSON of the ten fields).

    Null fields are written as JSON nulls so the message always has all ten fields.
    """
    payload = F.to_json(F.struct(*[F.col(n) for n in MESSAGE_FIELD_NAMES]), {"ignoreNullFields": "false"})
    key = F.when(F.col("patient_id") != F.lit(""), F.encode(F.col("patient_id"), "UTF-8"))
    return samples.select(key.alias("key"), F.encode(payload, "UTF-8").alias("value"), *samples.columns)

"""JSON parsing helpers for frames and topic messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Parser options: reject single-quoted strings, which JSON does not allow,
# and keep the text of anything that does not parse.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
}


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct with the given fields and a corrupt marker."""
    return F.from_json(text, with_corrupt_field(schema), PARSE_OPTIONS)


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object, with any JSON white space around it.

    The reader stops after the first complete value and ignores what follows.
    So the text is read as one field of a larger object that ends in a field
    named after the text's own hash: only if nothing but white space follows
    the value are these two the fields found.  ``parsed`` is
    ``parse_object(text, ...)``; a clean parse also rules out single quotes,
    and where it was flagged, maybe only because a field's type did not fit,
    a parse without typed fields decides on those.
    """
    last = F.concat(F.lit("k"), F.xxhash64(text).cast("string"))
    whole = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit(',"'), last, F.lit('":0}')))
    untyped = parse_object(text, T.StructType([T.StructField("value", T.StringType())]))
    strict = parsed[CORRUPT].isNull() | untyped[CORRUPT].isNull()
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (whole == F.array(F.lit("value"), last)) & strict, F.lit(False))


def number_literal(text: Column, key: str) -> Column:
    """The text of a top-level number field, as written in the JSON; empty if there is none.

    Used only to tell integer literals (``10``) from decimal ones (``10.0``)
    when a number is printed back; the value itself comes from the parser.
    """
    field = parse_object(text, T.StructType([T.StructField(key, T.StringType())]))[key]
    return F.coalesce(F.regexp_extract(field, r"^-?[0-9][0-9.eE+\-]*$", 0), F.lit(""))


def string_field(text: Column, key: str) -> Column:
    """A top-level field's value if it is a string, else null."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_iso_time(text: Column) -> Column:
    """A full ISO-8601 date and time with its offset, as a UTC timestamp; null for anything else.

    The cast alone would also take ``2026``, ``12:30`` (as of today), times
    without an offset and region names.
    """
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(text))


def parse_once(df, text: str, schema: T.StructType, fields: dict):
    """Parse ``text`` once and add ``fields``, built from the parse, as columns.

    ``fields`` maps output names to functions of ``(parsed, ok)`` where
    ``parsed`` is the parsed struct and ``ok`` tells whether the text is one
    JSON object.  The new columns come out of a generator, which Spark does
    not push filters through, so a later filter on them cannot copy the JSON
    parse into itself and run it once for every use.
    """
    staged = df.select("*", parse_object(F.col(text), schema).alias("_json"))
    staged = staged.select("*", is_object(F.col(text), F.col("_json")).alias("_json_ok"))
    parsed, ok = F.col("_json"), F.col("_json_ok")
    row = F.struct(*[build(parsed, ok).alias(name) for name, build in fields.items()])
    return staged.select(*df.columns, F.inline(F.array(row)))

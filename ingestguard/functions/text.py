"""Text, JSON and time expressions that run inside the JVM.

Everything here builds a ``Column`` from built-in Spark functions, so it is
evaluated by Spark's own engine with no Python round trip per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 text that can never fail.

    Each maximal invalid byte sequence becomes one U+FFFD (so ``61 FF`` reads
    ``a\\ufffd`` and ``FF FE`` reads two U+FFFD); null stays null.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def text_digest(text: ColumnOrName) -> Column:
    """32 bytes (SHA-256) that stand for a text where texts are only compared for equality; null stays null."""
    return F.unhex(F.sha2(_col(text), 256))


def java_string_hash(text: ColumnOrName) -> Column:
    """The JVM ``String.hashCode`` of a text column, as a signed 32-bit int.

    It folds ``h = 31 * h + u`` over the UTF-16 code units and wraps at 32
    bits.  ``java.util.Objects.hashCode`` returns exactly that for a string,
    so the JVM computes it directly.  Null text gives null, not 0.
    """
    t = _col(text)
    h = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), t).cast("int")
    return F.when(t.isNotNull(), h)


# JSON white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def accept_repeated_names(spark) -> None:
    """Let this session read JSON objects that repeat a member name, which is valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text: ColumnOrName) -> Column:
    """Parse text that holds exactly one JSON value into a VARIANT.

    White space around the value is allowed.  Anything else (cut-off text,
    trailing characters, several values, non-standard tokens) gives null.
    A member name may occur twice; the last one counts (see
    ``accept_repeated_names``).  Spark's JSON readers stop after the first value, so
    the text is read inside two wrappers: ``[text]`` must parse to exactly
    one element and ``[text,0]`` must count exactly two.  If the text closed
    the wrapper early, both reads would stop at the same place and could not
    differ in length, so the pair proves that the whole text is one value.
    The second read only counts elements and builds no value.
    """
    t = _col(text)
    one = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]")))
    return _one_value(one, two)


def _one_value(one: Column, two: Column) -> Column:
    first = F.variant_get(one, "$[0]", "variant")
    whole = first.isNotNull() & F.variant_get(one, "$[1]", "variant").isNull() & (two == 2)
    return F.when(whole, first)


def json_kind(text: ColumnOrName, parsed: Column) -> Column:
    """'object', 'array' or 'scalar' for text that ``strict_json`` parsed."""
    first = F.substring(F.ltrim(_col(text), F.lit(JSON_WHITESPACE)), 1, 1)
    return (F.when(parsed.isNull(), F.lit(None).cast("string"))
            .when(first == "{", "object")
            .when(first == "[", "array")
            .otherwise("scalar"))


def is_variant_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.schema_of_variant(v).startswith("OBJECT")


# A JSON string token; possessive quantifiers keep long strings off the stack.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Keep every string that is not a key with a null value; drop the null
# members with the comma that joins them to their neighbours.
_NULL_MEMBER = (rf'({_JSON_STRING})(?!:null[,}}])'
                rf'|,{_JSON_STRING}:null(?=[,}}])'
                rf'|{_JSON_STRING}:null,'
                rf'|{_JSON_STRING}:null(?=}})')


def strip_null_members(compact_json: ColumnOrName) -> Column:
    """Remove members whose value is null from compact JSON text, at any depth.

    Null elements of arrays are values, not members, and are kept.  The
    pattern reads string tokens whole, so text inside strings is never
    mistaken for a member.
    """
    return F.regexp_replace(_col(compact_json), _NULL_MEMBER, "$1")


_MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: ColumnOrName) -> Column:
    """The timestamp truncated to its hour in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_month(ts: ColumnOrName) -> Column:
    """The calendar month of a timestamp in UTC as 'YYYY-MM'."""
    wall = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(wall, "yyyy-MM")


def with_json_document(df, text: ColumnOrName, out: str = "_doc", kind: str = "_kind"):
    """Add ``out`` (``strict_json`` of ``text``) and ``kind`` ('object', 'array', 'scalar').

    The two wrapped parses are evaluated once per row inside a one-row
    generator.  Filters on the result cannot move below a generator, so the
    optimizer never copies the parses into later filters, and each text is
    read exactly twice however often the result is used.
    """
    accept_repeated_names(df.sparkSession)
    t = _col(text)
    parses = F.struct(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).alias("_json_one"),
                      F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))).alias("_json_two"))
    staged = df.select("*", F.inline_outer(F.array(parses)))
    doc = staged.withColumn(out, _one_value(F.col("_json_one"), F.col("_json_two")))
    return doc.drop("_json_one", "_json_two").withColumn(kind, json_kind(t, F.col(out)))


def utc_date(ts: ColumnOrName) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))

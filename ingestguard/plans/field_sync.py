"""Keep the table with one cell per claim field in line with the claims topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.functions.json_fields import json_string, json_value_text
from ingestguard.operators.cells import CLAIM_FIELDS, current_cells, is_empty_value, table_cells
from ingestguard.operators.claims import topic_claim_objects
from ingestguard.sources.wide_column import wide_column_put

FAMILY = b"d"
# A number as JSON writes it.
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def _same_number(a: Column, b: Column) -> Column:
    """Whether two number texts have equal values, to 18 decimal places where 20 digits before the point suffice."""
    exact = [c.try_cast("decimal(38,18)") for c in (a, b)]
    return exact[0].eqNullSafe(exact[1]) & (a.try_cast("double") == b.try_cast("double"))


def wanted_fields(messages: DataFrame, topic: str = "claims.ingest") -> DataFrame:
    """Each claim's fields by its latest message: claim_id, field, text, is_number, written_at (epoch milliseconds).

    The latest message is chosen as in ``claim_latest_state``.  Fields that are
    neither text nor number have null text.
    """
    obj = F.col("_obj")
    fields = F.array(*(F.struct(F.lit(f).alias("field"), json_value_text(obj, f).alias("text"),
                                json_string(obj, f).isNull().alias("is_number")) for f in CLAIM_FIELDS))
    claims = topic_claim_objects(messages, topic).select(
        json_string(obj, "claim_id").alias("claim_id"), "timestamp", "partition", "offset", fields.alias("fields"))
    latest = F.max_by(F.struct("timestamp", "fields"), F.struct("timestamp", "partition", "offset"))
    return (claims.where("claim_id IS NOT NULL").groupBy("claim_id").agg(latest.alias("_l"))
            .select("claim_id", F.unix_millis("_l.timestamp").alias("written_at"), F.inline("_l.fields")))


def claim_field_problems(messages: DataFrame, cells: DataFrame, topic: str = "claims.ingest",
                         table: str = "claims_by_field") -> DataFrame:
    """Fields whose stored cell disagrees with the claim's latest message, with the cell that mends it.

    problem: 'missing' (no cell), 'empty' (null or zero-length although the
    message has a value), 'outdated' (another value) or 'surplus' (a value
    that the message does not have).  Text compares exactly; a number also
    agrees with stored text that writes the same number in another way.  Only
    rows keyed by the id of a claim in the topic are looked at.
    """
    wanted = wanted_fields(messages, topic).select(
        "*", F.encode("claim_id", "UTF-8").alias("row_key"), F.encode("field", "UTF-8").alias("qualifier"))
    stored = current_cells(table_cells(cells, table).where(F.col("family") == F.lit(FAMILY))).select(
        "row_key", "qualifier", "ts", "seq", "value")
    text, value = F.col("text"), F.col("value")
    stored_text = F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))
    equal = (F.encode(text, "UTF-8") == value) | (
        F.col("is_number") & stored_text.rlike(_JSON_NUMBER) & _same_number(text, stored_text))
    problem = (F.when(text.isNull(), F.when(~is_empty_value(value), "surplus"))
               .when(F.col("ts").isNull(), "missing")
               .when(F.coalesce(equal, F.lit(False)), None)
               .when(is_empty_value(value), "empty")
               .otherwise("outdated"))
    return wanted.join(stored, ["row_key", "qualifier"], "left").withColumn("problem", problem).where(
        "problem IS NOT NULL").select(
        "claim_id", "field", "problem", "row_key", F.lit(FAMILY).alias("family"), "qualifier",
        # The new version comes after the stored one, whichever clock was ahead.
        F.greatest("written_at", "ts").alias("ts"), (F.coalesce("seq", F.lit(0)) + 1).cast("bigint").alias("seq"),
        F.encode(text, "UTF-8").alias("value"))


def sync_claim_fields(messages: DataFrame, cells: DataFrame, target: str, topic: str = "claims.ingest",
                      table: str = "claims_by_field") -> DataFrame:
    """Write what ``claim_field_problems`` finds to the wide-column table ``target``, and list it.

    ``cells`` are all cells stored so far, those of ``target`` included.
    Surplus cells are cleared by a version with a null value.  Other cells stay
    untouched, and a second run finds nothing.  Result: claim_id, field, problem.
    """
    found = claim_field_problems(messages, cells, topic, table).checkpoint()
    wide_column_put(found, target)
    return found.select("claim_id", "field", "problem")

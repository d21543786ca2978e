"""Claim records from API responses and from the claim topic.

Bodies and messages are parsed in the JVM into VARIANT values, and fields
are read by exact name with their JSON type checked, so that no record can
fail a job and no number turns into text by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestguard.functions.json_fields import (
    iso_date,
    iso_instant,
    json_integer,
    json_number,
    json_string,
    number_or_grouped_text,
)
from ingestguard.functions.text import (
    is_variant_object,
    strict_json,
    strip_null_members,
    utc_date,
    utc_hour,
    utf8_text,
    with_json_document,
)
from ingestguard.operators.cells import table_cells
from ingestguard.operators.medians import exact_medians
from ingestguard.operators.messages import with_message_problem
from ingestguard.operators.ordinals import spread
from ingestguard.sources.topics import topic_scan
from ingestguard.workspace import stored

RECORD_COLUMNS = ["response_id", "record_index", "claim_id", "policy_no", "people_id",
                  "claim_date", "reported_at", "incident_type", "amount", "currency",
                  "status", "adjuster", "notes"]


def _array_items(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _document_items(doc: Column, kind: Column) -> Column:
    """The elements of an array or of an object's ``data`` array, or else the object itself."""
    data = F.try_variant_get(doc, "$.data", "array<variant>")
    return (F.when(kind == "array", _array_items(doc))
            .when((kind == "object") & data.isNotNull(), data)
            .when(kind == "object", F.array(doc)))


def with_body_records(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_items``: the records of each response body as an array of VARIANT values.

    A body that is one JSON value yields the elements of a top-level array,
    the elements of the ``data`` array of a top-level object, or the object
    itself.  Otherwise each line is tried on its own, for bodies of one JSON
    object per line, which means that every line with text begins with a
    brace.  Elements that are not objects are left as null so that
    positions stay those of the body.  The body is parsed once, in its own
    projection, before its parts are read.
    """
    parsed = with_json_document(responses, body, "_doc", "_kind")
    doc = F.col("_doc")
    staged = parsed.withColumn("_whole", _document_items(doc, F.col("_kind")))
    lines = F.transform(F.split(F.col(body), r"\r?\n"), lambda line: strict_json(line))
    one_per_line = ~F.col(body).rlike(r"(?md)^[ \t]*[^ \t\r\n{]")
    staged = staged.withColumn("_items", F.when(doc.isNull() & one_per_line, lines)
                               .otherwise(F.col("_whole")))
    objects = F.transform(F.col("_items"), lambda r: F.when(is_variant_object(r), r))
    return staged.withColumn("_items", objects).drop("_whole")


def claim_fields(record: Column) -> list[Column]:
    """Typed claim columns read from one parsed record."""
    return [
        json_string(record, "claim_id").alias("claim_id"),
        json_string(record, "policy_no").alias("policy_no"),
        json_integer(record, "people_id").alias("people_id"),
        iso_date(record, "claim_date").alias("claim_date"),
        iso_instant(record, "reported_at").alias("reported_at"),
        json_string(record, "incident_type").alias("incident_type"),
        number_or_grouped_text(record, "amount").alias("amount"),
        json_string(record, "currency").alias("currency"),
        json_string(record, "status").alias("status"),
        json_string(record, "adjuster").alias("adjuster"),
        json_string(record, "notes").alias("notes"),
    ]


def parsed_records(responses: DataFrame) -> DataFrame:
    """``response_id, record_index, record`` for every claim record of every body."""
    with_items = with_body_records(spread(responses.where(F.col("body").isNotNull())
                                          .select("response_id", "body"), "response_id"))
    return (with_items.select("response_id", F.posexplode_outer("_items").alias("record_index", "record"))
            .where(F.col("record").isNotNull())
            .select("response_id", F.col("record_index").cast("int"), "record"))


def claim_records_from_responses(responses: DataFrame) -> DataFrame:
    """One typed row per claim record, keyed by response and position in the body.

    Text is copied as given.  A claim served in two bodies appears twice.
    """
    recs = parsed_records(responses)
    return recs.select("response_id", "record_index", *claim_fields(F.col("record"))) \
        .select(*RECORD_COLUMNS)


def corrupt_response_quarantine(responses: DataFrame) -> DataFrame:
    """Responses whose body yields no claim record and is not the empty array, with a reason.

    reason: 'null_body', 'empty' (empty or only white space), 'not_json' (not
    exactly one JSON value), or 'no_records'.
    """
    body = F.col("body")
    parsed = with_body_records(spread(responses.select("response_id", "url", "http_status", "body"), "response_id"))
    n_records = F.size(F.filter(F.col("_items"), lambda r: r.isNotNull()))
    empty_array = (F.col("_kind") == "array") & (F.size(_array_items(F.col("_doc"))) == 0)
    reason = (F.when(body.isNull(), "null_body")
              .when(F.trim(body, F.lit(" \t\n\r")) == "", "empty")
              .when(F.col("_kind").isNull(), "not_json").otherwise("no_records"))
    bad = body.isNull() | ((F.coalesce(n_records, F.lit(0)) <= 0)
                           & ~F.coalesce(empty_array, F.lit(False)))
    return (parsed.where(bad)
            .select("response_id", "url", "http_status", reason.alias("reason")))


def claim_duplicates_across_responses(responses: DataFrame) -> DataFrame:
    """Claims served in two or more records, and whether all their copies agree.

    ``identical`` compares every parsed column except the record's position,
    nulls counting as equal: the copies agree exactly when the smallest and
    the greatest record of the claim are equal.  Both are kept by a partial
    aggregate, so a claim served many times never gathers in one task.
    """
    recs = claim_records_from_responses(responses).where(F.col("claim_id").isNotNull())
    compared = F.struct(*[c for c in RECORD_COLUMNS if c not in ("response_id", "record_index")])
    per_response = recs.groupBy("claim_id", "response_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(compared).alias("_lo"), F.max(compared).alias("_hi"))
    return (per_response.groupBy("claim_id")
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("responses"),
                 F.min("_lo").eqNullSafe(F.max("_hi")).alias("identical"))
            .where(F.col("occurrences") > 1))


def ingest_records(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetched bodies into publishable records and quarantined bodies.

    A body that is one JSON array yields one record per element, as does the
    ``data`` array of one JSON object; another object yields one record, and
    ``[]`` or an empty body yields none.  Any
    other body (HTML, cut-off JSON, several objects on lines) is quarantined
    with the reason and publishes nothing.  Each record becomes compact JSON
    with sorted keys and without null members.  Bodies are parsed once:
    records and quarantined bodies come from one stored frame.  Only
    quarantined bodies keep their URL there, as it can be as long as the body
    (in ``data:`` URLs) and would be repeated for every record.
    """
    body = F.col("body")
    blank = body.isNull() | (F.trim(body, F.lit(" \t\n\r")) == "")
    classified = with_json_document(
        spread(responses.select("response_id", "url", "http_status", "body"), "response_id"), "body", "_doc", "_kind")
    usable = F.coalesce(F.col("_kind").isin("array", "object"), F.lit(False))
    items = _document_items(F.col("_doc"), F.col("_kind"))
    split = (classified.select("response_id", "url", "http_status",
                               F.when(~blank & ~usable, F.lit("not_json")).alias("reason"),
                               F.posexplode_outer(items).alias("record_index", "_rec"))
             .select("response_id", F.when(F.col("reason").isNotNull(), F.col("url")).alias("url"), "http_status", "reason",
                     "record_index", strip_null_members(F.to_json(F.col("_rec"))).alias("value")))
    split = stored(split)
    records = split.where(F.col("value").isNotNull()).select("response_id", "record_index", "value")
    quarantine = split.where(F.col("reason").isNotNull()).select(
        "response_id", "url", "http_status", "reason")
    return records, quarantine


def topic_claim_objects(messages: DataFrame, topic: str = "claims.ingest") -> DataFrame:
    """Messages of a topic whose value is a valid UTF-8 JSON object, with the object parsed."""
    judged = with_message_problem(topic_scan(messages, topic)
                                  .select("partition", "offset", "timestamp", "value"))
    return judged.where(F.col("problem").isNull()).select("partition", "offset", "timestamp", "_obj")


def claim_messages_parsed(messages: DataFrame, topic: str = "claims.ingest") -> DataFrame:
    """The claim topic's JSON messages as a typed claim table.

    Fields are read by exact name; a missing field or one of another JSON
    type is null, and a text amount is null.
    """
    obj = F.col("_obj")
    fields = {
        "claim_id": json_string(obj, "claim_id"),
        "policy_no": json_string(obj, "policy_no"),
        "people_id": json_integer(obj, "people_id"),
        "claim_date": iso_date(obj, "claim_date"),
        "reported_at": iso_instant(obj, "reported_at"),
        "incident_type": json_string(obj, "incident_type"),
        "amount": json_number(obj, "amount"),
        "currency": json_string(obj, "currency"),
        "status": json_string(obj, "status"),
        "adjuster": json_string(obj, "adjuster"),
    }
    return topic_claim_objects(messages, topic).select(
        "partition", "offset", "timestamp", *[c.alias(n) for n, c in fields.items()])


def claim_latest_state(messages: DataFrame, topic: str = "claims.ingest") -> DataFrame:
    """The latest message per claim: greatest timestamp, then partition, then offset.

    Only valid UTF-8 JSON objects with a string claim_id count.  The latest
    is picked with ``max_by``, which aggregates partially, so a claim with
    many updates never gathers in one place.
    """
    obj = F.col("_obj")
    claims = topic_claim_objects(messages, topic).select(
        json_string(obj, "claim_id").alias("claim_id"),
        json_string(obj, "status").alias("status"),
        json_string(obj, "policy_no").alias("policy_no"),
        "timestamp", "partition", "offset").where(F.col("claim_id").isNotNull())
    return latest_per_claim(claims)


def latest_per_claim(claims: DataFrame) -> DataFrame:
    position = F.struct("timestamp", "partition", "offset")
    latest = F.max_by(F.struct("status", "policy_no", "timestamp", "partition", "offset"), position)
    return (claims.groupBy("claim_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("messages"))
            .select("claim_id", "_l.status", "_l.policy_no", "_l.timestamp", "_l.partition",
                    "_l.offset", "messages"))


def claim_status_history(messages: DataFrame, topic: str = "claims.ingest") -> DataFrame:
    """Which status each claim had from when to when, one row per version.

    A claim's messages are ordered by timestamp, partition and offset;
    neighbours with the same status (null included) form one version.  Each
    UTC hour of a claim is folded into versions first, so only these are
    gathered per claim, not all messages of a busy one.
    """
    obj, place = F.col("_obj"), ["timestamp", "partition", "offset"]
    claims = topic_claim_objects(messages, topic).select(
        json_string(obj, "claim_id").alias("claim_id"), json_string(obj, "status").alias("status"), *place,
        F.lit(1).cast("bigint").alias("messages")).where(F.col("claim_id").isNotNull())
    for part in ([utc_hour("timestamp")], []):
        claims = _folded_versions(claims, ["claim_id"], part, place)
    in_claim = Window.partitionBy("claim_id").orderBy(*place)
    return claims.select("claim_id", F.row_number().over(in_claim).cast("bigint").alias("version"), "status",
                         F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_claim).alias("valid_to"), "messages")


def _folded_versions(rows: DataFrame, key: list[str], part: list[Column], place: list[str]) -> DataFrame:
    """Neighbouring rows of a key, and of a part of it, with the same status as one row at the first one's place."""
    ordered = Window.partitionBy(*key, *part).orderBy(*place)
    starts = F.lag(F.lit(True)).over(ordered).isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(ordered))
    numbered = rows.withColumn("_starts", starts.cast("bigint")).withColumn("_run", F.sum("_starts").over(ordered))
    parts = [p.alias(f"_part{i}") for i, p in enumerate(part)]
    return (numbered.select("*", *parts).groupBy(*key, *(f"_part{i}" for i in range(len(part))), "_run")
            .agg(F.min(F.struct(*place, "status")).alias("_first"), F.sum("messages").alias("messages"))
            .select(*key, "_first.*", "messages"))


def latest_claims(messages: DataFrame, topic: str = "claims.ingest") -> DataFrame:
    """The typed fields of each claim's latest message, chosen as in ``claim_latest_state``."""
    claims = claim_messages_parsed(messages, topic).where(F.col("claim_id").isNotNull())
    fields = [c for c in claims.columns if c != "claim_id"]
    latest = F.max_by(F.struct(*fields), F.struct("timestamp", "partition", "offset"))
    return claims.groupBy("claim_id").agg(latest.alias("_l")).select("claim_id", "_l.*")


def compact_batches(batches: DataFrame) -> DataFrame:
    """One row per claim from the appended batches of an upsert-style sink.

    The latest message (timestamp, partition, offset, batch_id) gives the
    state, so a late batch with an older state never wins.  Messages add up
    over the batches; a batch that was replayed counts once.
    """
    state = F.struct("status", "policy_no", "timestamp", "partition", "offset")
    place = F.struct("timestamp", "partition", "offset", "batch_id")
    once = batches.groupBy("batch_id", "claim_id").agg(
        F.max_by(state, place).alias("_s"), F.max("messages").alias("messages"))
    latest = F.max_by("_s", F.struct("_s.timestamp", "_s.partition", "_s.offset", "batch_id"))
    return (once.groupBy("claim_id")
            .agg(latest.alias("_s"), F.sum("messages").alias("messages"), F.max("batch_id").alias("batch_id"))
            .select("claim_id", "_s.*", "messages", "batch_id"))


def api_topic_claim_reconciliation(api_records: DataFrame, topic_claims: DataFrame) -> DataFrame:
    """Claim ids present on exactly one side: 'api_only' or 'topic_only', with record counts."""
    a = (api_records.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
         .agg(F.count(F.lit(1)).alias("_api")))
    t = (topic_claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
         .agg(F.count(F.lit(1)).alias("_topic")))
    both = a.join(t, "claim_id", "full_outer")
    return (both.where(F.col("_api").isNull() | F.col("_topic").isNull())
            .select("claim_id",
                    F.when(F.col("_topic").isNull(), "api_only").otherwise("topic_only").alias("side"),
                    F.coalesce("_api", "_topic").alias("records")))


def claim_ingest_latency(responses: DataFrame, messages: DataFrame, cells: DataFrame,
                         topic: str = "claims.ingest", table: str = "claims_ingest") -> DataFrame:
    """Per UTC day of reporting: the API's claims, how many reached topic and store, and the median hours it took.

    A claim counts once, on the day of its earliest ``reported_at``; claims
    without one share a row with a null date.  It reached the topic with its
    earliest message and the store with its earliest cell version.  Claims
    that the API does not have are left out.
    """
    served = (claim_records_from_responses(responses).where("claim_id IS NOT NULL")
              .groupBy("claim_id").agg(F.min("reported_at").alias("reported_at")))
    published = (topic_claim_objects(messages, topic)
                 .groupBy(json_string(F.col("_obj"), "claim_id").alias("claim_id")).agg(F.min("timestamp").alias("topic_at")))
    values = table_cells(cells, table).where((F.col("family") == F.lit(b"cf")) & (F.col("qualifier") == F.lit(b"column")))
    stored = (with_message_problem(values.select("ts", "value")).where("problem IS NULL")
              .groupBy(json_string(F.col("_obj"), "claim_id").alias("claim_id"))
              .agg(F.timestamp_millis(F.min("ts")).alias("store_at")))
    delay = lambda at: F.unix_micros(at) - F.unix_micros("reported_at")
    claims = (served.join(published, "claim_id", "left").join(stored, "claim_id", "left")
              .select(utc_date("reported_at").alias("reported_date"), "topic_at", "store_at",
                      delay("topic_at").alias("to_topic"), delay("store_at").alias("to_store")).checkpoint())
    days = claims.groupBy("reported_date").agg(
        F.count(F.lit(1)).alias("claims"), F.count("topic_at").alias("in_topic"), F.count("store_at").alias("in_store"))
    for stage in ("topic", "store"):
        hours = exact_medians(claims, "reported_date", f"to_{stage}", step=60_000_000)
        days = days.join(hours.select("reported_date", (F.col("median") / 3.6e9).alias(f"hours_to_{stage}")),
                         "reported_date", "left")
    return days


def response_fetch_summary(responses: DataFrame) -> DataFrame:
    """Per requested page: fetches, successes, failures and distinct bodies.

    Pages are compared by URL with surrounding spaces removed and in lower
    case, so a re-typed URL counts as the same page.  ``never_ok`` marks
    pages with no successful (HTTP 200) fetch.
    """
    page = F.lower(F.trim(F.col("url")))
    ok = (F.col("http_status") == 200).cast("bigint")
    return (responses.groupBy(page.alias("page_url"))
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.sum(ok).alias("ok_fetches"),
                 F.sum(1 - ok).alias("failed_fetches"),
                 F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .withColumn("never_ok", F.col("ok_fetches") == 0))


__all__ = [
    "api_topic_claim_reconciliation",
    "claim_duplicates_across_responses",
    "claim_latest_state",
    "claim_messages_parsed",
    "claim_records_from_responses",
    "corrupt_response_quarantine",
    "ingest_records",
]

"""Records from JSON documents, with a schema inferred across all of them.

Each document that is one JSON array yields one record per element; one
JSON object yields one record; ``[]`` and blank documents yield none.  The
schema is inferred in one distributed aggregate that merges the types of
every field (``schema_of_variant_agg``), so no document passes through the
driver: only one type per field name does.  Columns come out sorted by name;
of names that differ only in case the later ones get ``_`` at the end.
A field seen with conflicting types, or only as null, is read as text.
Documents that are not exactly one JSON value are kept, whole, in
``_corrupt_record`` so that a caller can stop before publishing them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestguard.functions.text import is_variant_object, with_json_document


def _stored_type(kind: T.DataType) -> str:
    """The type, as SQL text, in which values of a merged type are kept.

    Numbers with a fraction in any record are double.  An object that never
    had a member is an empty map.  Objects whose member names differ only in
    case, and whatever has no single type, stay JSON text.
    """
    if isinstance(kind, T.ArrayType):
        return f"array<{_stored_type(kind.elementType)}>"
    if isinstance(kind, T.StructType):
        if not kind.fields:
            return "map<string, string>"
        if len({f.name.lower() for f in kind}) < len(kind):
            return "string"
        members = (f"`{f.name.replace('`', '``')}`: {_stored_type(f.dataType)}" for f in kind)
        return f"struct<{', '.join(members)}>"
    if isinstance(kind, (T.DecimalType, T.FloatType)):
        return "double"
    return "string" if isinstance(kind, (T.VariantType, T.NullType)) else kind.simpleString()


def inferred_types(records: DataFrame, record_col: str = "_rec") -> dict[str, str]:
    """The type of every top-level field over all records, merged in one aggregate."""
    found = records.select(F.explode(F.try_variant_get(record_col, "$", "map<string,variant>")).alias("field", "_value"))
    merged = found.groupBy("field").agg(F.schema_of_variant_agg("_value").alias("kind")).orderBy("field").collect()
    types = {}
    for field, kind in merged:  # one row per field name
        kind = re.sub(r"(^|: |ARRAY<)OBJECT<", r"\1STRUCT<", kind)
        types[field] = _stored_type(T.DataType.fromDDL(re.sub(r"((?:^|: |ARRAY<))VOID\b", r"\1STRING", kind)))
    return types


def field_summary(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """field, type and records for every field name at the top level of any record.

    ``records`` counts those where the field is not null.  Numbers are
    'bigint', or 'double' if any has a fraction or an exponent; fields of
    mixed kinds, or only of nulls, are 'string'.
    """
    fields = _object_records(bodies, body_col)[1].select(
        F.explode(F.try_variant_get("_rec", "$", "map<string,variant>")).alias("field", "_value"))
    kind = F.schema_of_variant("_value")
    plain = (F.when(kind == "VOID", None).when(kind == "BIGINT", "bigint").when(kind == "BOOLEAN", "boolean")
             .when(kind.startswith("OBJECT"), "struct").when(kind.startswith("ARRAY"), "array")
             .when(kind == "STRING", "string").otherwise("double"))
    kinds = F.collect_set("_kind")  # at most six kinds
    return (fields.select("field", plain.alias("_kind")).groupBy("field")
            .agg(F.count("_kind").alias("records"), kinds.alias("_kinds"))
            .select("field", F.when(F.size("_kinds") == 1, F.col("_kinds")[0])
                    .when(F.array_sort("_kinds") == F.array(F.lit("bigint"), F.lit("double")), "double")
                    .otherwise("string").alias("type"), "records"))


def _object_records(bodies: DataFrame, body_col: str) -> tuple[DataFrame, DataFrame]:
    """The parsed bodies, and every record in them that is a JSON object."""
    parsed = with_json_document(bodies.select(F.col(body_col).alias("_body")), "_body", "_doc", "_kind")
    items = (F.when(F.col("_kind") == "array", F.try_variant_get("_doc", "$", "array<variant>"))
             .when(F.col("_kind") == "object", F.array(F.col("_doc"))))
    return parsed, parsed.select(F.explode_outer(items).alias("_rec")).where(is_variant_object(F.col("_rec")))


def json_infer_records(bodies: DataFrame, body_col: str = "body",
                       schema: str | None = None) -> DataFrame:
    """One row per record of every JSON document, typed by ``schema`` or by inference."""
    parsed, records = _object_records(bodies, body_col)
    blank = F.trim(F.col("_body"), F.lit(" \t\n\r")) == ""
    corrupt = parsed.where(F.col("_doc").isNull() & F.col("_body").isNotNull() & ~blank) \
        .select(F.col("_body").alias("_corrupt_record"))
    if schema:
        typed = records.select(F.try_variant_get("_rec", "$", schema).alias("_r")).select("_r.*")
    elif types := inferred_types(records):
        members, taken = F.try_variant_get("_rec", "$", "map<string,variant>"), set()
        columns = []
        for field, kind in types.items():
            name = field
            while name.lower() in taken:  # tables know no difference of case
                name += "_"
            taken.add(name.lower())
            columns.append(F.try_variant_get(members[field], "$", kind).alias(name))
        typed = records.select(*columns)
    else:
        return corrupt
    if corrupt.limit(1).count() == 0:
        return typed
    return typed.withColumn("_corrupt_record", F.lit(None).cast("string")).unionByName(
        corrupt, allowMissingColumns=True)

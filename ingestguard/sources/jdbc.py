"""Relational sources read over JDBC.

Reads keep the database's own schema.  A parallel read splits the key range
into ``num_partitions`` queries; the bounds only split the read and never
filter it (rows outside the bounds land in the first or last range).
Filters written with ``DataFrame.where`` are pushed to the database, which
evaluates them; ``jdbc_query_scan`` sends a whole query instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeSplit:
    """Split a read on a numeric, date or timestamp column into equal ranges."""

    column: str
    lower_bound: int | str
    upper_bound: int | str
    num_partitions: int

    def options(self) -> dict[str, str]:
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower_bound),
            "upperBound": str(self.upper_bound),
            "numPartitions": str(self.num_partitions),
        }


def reader_options(url: str, dbtable: str, properties: dict[str, str] | None = None,
                   split: RangeSplit | None = None) -> dict[str, str]:
    """The options of one JDBC read, with the split if one is asked for."""
    opts = {"url": url, "dbtable": dbtable}
    opts.update(properties or {})
    if split is not None:
        opts.update(split.options())
    return opts


def subquery(query: str, alias: str = "data") -> str:
    """Wrap a query so that it can stand where a table name goes."""
    return f"({query.strip().rstrip(';')}) {alias}"


def jdbc_table_scan(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    split: RangeSplit | None = None) -> DataFrame:
    """Read a whole database table, in parallel key ranges when ``split`` is given."""
    return spark.read.format("jdbc").options(**reader_options(url, table, properties, split)).load()


def jdbc_query_scan(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None,
                    split: RangeSplit | None = None) -> DataFrame:
    """Read the result of a query that the database evaluates.

    The query is sent as a derived table (``dbtable``), not with the
    ``query`` option, so that it can still be split into ranges.
    """
    return spark.read.format("jdbc").options(
        **reader_options(url, subquery(query), properties, split)).load()


def count_query(table_or_query: str) -> str:
    """A query that lets the database count rows, so that no row crosses the wire."""
    source = subquery(table_or_query, "counted") if " " in table_or_query.strip() else table_or_query
    return f"SELECT COUNT(*) AS row_count FROM {source}"


@dataclass(frozen=True)
class BalancedRanges:
    """Key ranges of near-equal row counts; ``bounds`` are the ranges' first keys, but for the first."""

    column: str
    bounds: tuple[int, ...]

    def predicates(self) -> list[str]:
        """SQL conditions, one per range, that together match every row once.  The first takes null keys."""
        name = self.column
        if not self.bounds:
            return ["1 = 1"]
        inner = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(self.bounds, self.bounds[1:])]
        return [f"{name} < {self.bounds[0]} OR {name} IS NULL", *inner, f"{name} >= {self.bounds[-1]}"]

    def number(self) -> Column:
        """The range of a row, from 1."""
        below = F.size(F.filter(F.array(*(F.lit(b) for b in self.bounds)), lambda b: b <= F.col(self.column)))
        return F.when(F.col(self.column).isNull() | F.lit(not self.bounds), 1).otherwise(1 + below)


def balanced_ranges(keys: DataFrame, column: str, ranges: int = 16) -> BalancedRanges:
    """Split whole-number keys at their quantiles into at most ``ranges`` ranges.

    Ranges of equal width, as ``RangeSplit`` gives, leave most tasks idle where
    keys cluster.  ``keys`` needs only the key column, so a database can be
    asked for that alone, or for a sample of it.  Keys that fill several
    quantiles get one range.
    """
    shares = [i / ranges for i in range(ranges)]
    found = keys.agg(F.percentile_approx(column, shares, 1000 * ranges).alias("at"), F.min(column).alias("low")).first()
    return BalancedRanges(column, tuple(sorted({k for k in found["at"] or [] if k > found["low"]})))


def jdbc_ranges_scan(spark: SparkSession, url: str, table: str, ranges: BalancedRanges,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table with one query per range."""
    return spark.read.jdbc(url, table, predicates=ranges.predicates(), properties=properties or {})


def range_rows(df: DataFrame, ranges: BalancedRanges) -> DataFrame:
    """range_id, lower_key (inclusive), upper_key (exclusive) and the rows of each range."""
    spark = df.sparkSession
    edges = [None, *ranges.bounds, None]
    listed = spark.createDataFrame([(i + 1, low, high) for i, (low, high) in enumerate(zip(edges, edges[1:]))],
                                   "range_id int, lower_key bigint, upper_key bigint")
    counted = df.groupBy(ranges.number().alias("range_id")).agg(F.count(F.lit(1)).alias("rows"))
    return listed.join(counted, "range_id", "left").select(
        "range_id", "lower_key", "upper_key", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

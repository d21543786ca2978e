"""Quality rules whose limits follow the data of each language and source.

Counts per document (words, symbols, repeated lines, repeated phrases) come
from SQL functions over its words.  Quantile sketches of the shares of
symbols, repeated lines and word length are kept per language and source.
Their quartiles are drawn towards those of the language and of everything,
the more so the smaller the source is.  A document is dropped where it lies
far outside its group.  The distance is measured on the quieter side of the
median, so a group's junk cannot widen it while most of its texts are sound.
Where most texts have no symbols or repeated lines, the least distance decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.workspace import run_dir

#: White space between words, as a regular expression.
SPACE = r"[\x09-\x0D\x20]"
SYMBOLS = "[#*$%&|<>]"
#: Words of a phrase that counts when it occurs again.
PHRASE = 5
#: Texts with fewer words fail, as do those with a larger percentage of repeated words.
MIN_WORDS, MAX_REPEATED = 10, 20
#: With so many documents a group counts as much as the larger group around it.
EVEN = 50
#: Measures with the least distance between median and limit.
MEASURES = {"symbol_share": 0.12, "dup_line_share": 0.3, "word_length": 3.0}
#: The limits lie so many times as far beyond the median as the nearer quartile.
FAR = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a phrase found twice or more, its first occurrence included."""
    def covered(phrases: Column) -> Column:
        placed = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(rows: Column) -> Column:
            def same(i: Column) -> Column:
                return F.coalesce(F.get(rows, i)["h"], F.lit(None).cast("bigint"))
            twice = F.filter(rows, lambda r, i: r["h"].eqNullSafe(same(i + 1))
                             | ((i > 0) & r["h"].eqNullSafe(same(F.greatest(i - 1, F.lit(0))))))
            return F.sort_array(F.transform(twice, lambda r: r["i"]))

        def total(starts: Column) -> Column:
            own = F.transform(starts, lambda s, i: F.least(
                F.lit(PHRASE), F.coalesce(F.get(starts, i + 1) - s, F.lit(PHRASE))))
            return F.aggregate(own, F.lit(0).cast("bigint"), lambda a, b: a + b)

        return _let(_let(placed, again), total)

    def phrases(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (PHRASE - 1), F.lit(0))),
                           lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, PHRASE))))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), phrases),
                lambda p: F.when(F.size(F.array_distinct(p)) == F.size(p), F.lit(0).cast("bigint"))
                .otherwise(covered(p)))


def with_counts(documents: DataFrame) -> DataFrame:
    """Add a struct ``q`` of cheap counts and the document's ``words`` in it."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x09-\\x0D\\x20]"))
    found = _let(F.struct(text_words(text).alias("words"), lines.alias("lines")), lambda x: F.struct(
        x["words"].alias("words"), F.size(x["words"]).cast("bigint").alias("n_words"),
        F.length(F.array_join(x["words"], "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size(x["lines"]).alias("n_lines"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("bigint").alias("n_dup_lines")))
    return documents.withColumn("q", found)


def _measures() -> dict[str, Column]:
    q = F.col("q")
    return {"symbol_share": q["n_symbols"] / q["word_chars"], "dup_line_share": q["n_dup_lines"] / q["n_lines"],
            "word_length": q["word_chars"] / q["n_words"]}


def group_limits(documents: DataFrame) -> DataFrame:
    """lang, source and the greatest allowed value of every measure, from one sketch each."""
    counted = with_counts(documents.select("lang", "source", "text")).where(F.col("q")["n_words"] >= MIN_WORDS)
    measured = counted.select("lang", "source", *(m.alias(n) for n, m in _measures().items()))
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES)).checkpoint()

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(
            F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES))

    by_lang = merged("lang").select(F.col("lang").alias("l"), F.struct("n", *MEASURES).alias("of_lang"))
    overall = merged().select(F.struct("n", *MEASURES).alias("of_all"))
    grouped = (sketches.select("lang", "source", F.struct("n", *MEASURES).alias("own"))
               .join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).crossJoin(overall))

    def quantile(measure: str, rank: float) -> Column:
        own, of_lang, of_all = (F.expr(f"kll_sketch_get_quantile_double({group}.{measure}, {rank}D)")
                                for group in ("own", "of_lang", "of_all"))

        def drawn(value: Column, n: Column, towards: Column) -> Column:
            return (n * value + EVEN * towards) / (n + EVEN)
        return drawn(own, F.col("own.n"), drawn(of_lang, F.col("of_lang.n"), of_all))

    def limit(measure: str, least: float) -> Column:
        low, middle, high = (quantile(measure, rank) for rank in (0.25, 0.5, 0.75))
        return (middle + F.greatest(FAR * F.least(middle - low, high - middle), F.lit(least))).alias(f"max_{measure}")

    return grouped.select("lang", "source", *(limit(m, least) for m, least in MEASURES.items()))


def judge_quality(documents: DataFrame, name: str = "quality") -> DataFrame:
    """Every column of ``documents`` and one struct, ``name``, which replaces a column of that name.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too few words, or too many repeated ones) and kept.  A null
    text has no words.  Null languages and sources are groups of their own.
    Repeated rows are judged alike; other columns pass unchanged.
    """
    spark = documents.sparkSession
    # A stored table has a known size: Spark broadcasts it while small and shuffles otherwise.
    path = run_dir(spark, "quality_limits")
    group_limits(documents).write.parquet(path)
    limits = spark.read.parquet(path).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.struct(*(f"max_{m}" for m in MEASURES)).alias("_limits"))
    q = F.col("q")
    repeated = repeated_words(q["words"])
    own = {"lang", "source", "text"} & set(documents.columns)
    counted = with_counts(documents.select(F.struct("*").alias("row"), *own)).select(
        "row", "lang", "source", "q", repeated.alias("n_repeat_words"))
    base_failed = (q["n_words"] < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * q["n_words"])
    far = F.lit(False)
    for measured, measure in _measures().items():
        far = far | F.coalesce(F.when(q["n_words"] >= MIN_WORDS, measure > F.col("_limits")[f"max_{measured}"]), F.lit(False))
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                         & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*(F.col("row")[c].alias(c) for c in documents.columns if c.lower() != name.lower()), F.struct(
                *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
                "n_repeat_words", base_failed.alias("base_failed"), (~base_failed & ~far).alias("kept")).alias(name)))

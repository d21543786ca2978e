"""The corpus pipeline on made-up rows, with repeated rows and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_one_of_each_group(spark, scratch):
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choice("aeioust") for _ in range(rng.randint(2, 6))) for _ in range(60)) for _ in range(40)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(prose)]
    rows += [rows[0], rows[0], (None, prose[1], None, None, None), (None, prose[2] + " more", "en", "web", 1), (90, None, "en", "web", 0)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    result = corpus_pipeline.run(spark, scratch).collect()
    assert len(result) == len(prose) and {r.length for r in result} != {1}

"""The corpus pipeline on a small made-up corpus: what each stage drops, and that its parts fit together."""

from __future__ import annotations

import numpy as np
from corpora import table

import corpus_pipeline


def test_pipeline_drops_bad_copied_and_leaked_texts(spark, tmp_path):
    rng = np.random.default_rng(9)
    words = [f"{a}{b}{c}" for a in "bcdfgklm" for b in ("an", "or", "el", "it") for c in "aeiou"]
    good = [" ".join(rng.choice(words, 60)) for _ in range(150)]
    bad = [" ".join(f"{w} ###" for w in rng.choice(words, 40)) for _ in range(50)]
    item = " ".join(rng.choice(words, 25))
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(good + bad)]
    rows += [(500, good[0], "en", "s1"), (501, f"{good[1][:150]} {item} {good[2][:150]}", "en", "s0"), (502, None, None, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < len(good))) for i in range(len(good + bad))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        before, after = ({r["doc_id"] for r in d.select("doc_id").collect()} for d in (docs, kept))
        gone.append(before - after)
        docs = kept
    assert len(gone[0] & set(range(150, 200))) >= 48 and len(gone[0] - set(range(150, 200))) <= 2
    assert gone[1] == {500} and gone[2] == {501}

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"]
    assert 0 < result.count() <= 2 * docs.count()

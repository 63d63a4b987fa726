"""The whole corpus pipeline over small tables with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "tri", "ulm", "der", "sho") for b in ("n", "ra", "st", "zel", "vo", "lim")]


def prose(seed: int, n: int) -> str:
    """Made-up words on a single line."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def write_tables(spark, folder, documents: list[tuple], item: str) -> str:
    for name, rows, schema in (
            ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(k, k % 2, 0) for k in range(20)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_rows_are_judged_by_their_own_text(spark, workdir):
    item = prose(900, 30)
    good = [(k, prose(k, 80)) for k in range(30)]
    rows = [*good, (3, "# # short"), (None, "too short"), (None, prose(700, 80)), (5, good[5][1]), (40, good[6][1]),
            (8, f"{prose(701, 50)} {item}"), (41, None), (42, "")]
    documents = [(i, t, "en", f"s{k % 4}", len(t or "")) for k, (i, t) in enumerate(rows)]
    base = write_tables(spark, workdir, documents, item)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
    left = [(r.doc_id, r.text) for r in docs.collect()]
    expected = {t for _, t in good} | {prose(700, 80)}
    assert {t for _, t in left} == expected and len(left) == len(expected)
    assert corpus_pipeline.run(spark, base).count() == len(expected)


def test_empty_tables(spark, workdir):
    assert corpus_pipeline.run(spark, write_tables(spark, workdir, [], "none")).collect() == []

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from kerbside.sources.scratch import spool
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            documents(spark, tables.get(name, []), schema),
            ["score", "size", "moment", "odd.name"],
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # "snarfish" is an insult made up for the test.
    rng = random.Random(9)
    benchmark_text = random_text(rng, 25)
    texts = {
        n: random_text(rng, 120, 600) + " snarfish" * 3 * (n % 10 == 0)
        for n in range(200)
    }
    texts |= {
        201: texts[1],
        202: apply_random_edits(rng, texts[2], 1),
        203: f"{random_text(rng, 20_000)} {apply_random_edits(rng, benchmark_text, 2)}",
    }
    texts |= {204: None, 205: ""}
    rows = [(n, text, ("a", "b", None)[n % 3]) for n, text in texts.items()]
    labels = [(n, int(n % 10 == 0)) for n in range(150)]
    write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[3]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    input_df = docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    id_counts = [Counter([*texts, 3])]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = spool(stage(spark, docs_df, str(tmp_path)))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
        assert name == "sharding" or docs_df.schema == input_df.schema
    toxic, duplicates, contaminated = (
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    )
    assert (toxic, duplicates, contaminated) == (
        list(range(0, 200, 10)),
        [3, 201, 202],
        [203],
    )
    assert (
        id_counts[4] == id_counts[5]
        and id_counts[4].total() == 270
        and max(id_counts[4].values()) == 2
    )
    assert docs_df.select("shard").distinct().count() == 24


def test_empty_tables_produce_empty_result(spark, tmp_path):
    write_tables(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

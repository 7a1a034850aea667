"""Entry points that run the corpus operators with production settings, given ``(spark, data_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, expr, length, lit, substring_index, when

from kerbside.llm.class_lm import ClassBigramModel
from kerbside.llm.content_archive import ContentArchive
from kerbside.llm.curriculum import (
    Curriculum,
    assign_schedules_round_robin,
    plan_curriculum,
)
from kerbside.llm.decontamination import Decontaminator
from kerbside.llm.frames import in_fold, read_table
from kerbside.llm.jaccard import JaccardJoin
from kerbside.llm.neighbours import CurveSearch
from kerbside.llm.pseudonyms import pseudonymize
from kerbside.llm.sharding import ShardMapStore, add_shard_positions, record_size
from kerbside.llm.toxicity import ToxicityModel
from kerbside.llm.warc import (
    extract_header_field,
    read_warc_files,
    build_response_records,
    sha1_base32,
    split_records,
    write_warc_files,
)
from kerbside.sources.scratch import resolve_output_dir

# Weights at the start, middle and end of training (averaging 5, 2 and 1). The mix shifts towards low-weight sources.
SCHEDULE_CYCLE = ((7, 5, 3), (1, 3, 1), (0, 0.5, 3))
N_SHARDS = 24
# Spark redacts the values of config keys that contain "secret".
KEY_SETTING = "spark.kerbside.pseudonymSecret"
EXAMPLE_KEY = "public example key"


def build_default_curriculum(docs: DataFrame) -> Curriculum:
    """Plan a curriculum of 1.5 times the corpus size from ``SCHEDULE_CYCLE``, using each document at most twice."""
    return plan_curriculum(
        docs,
        assign_schedules_round_robin(docs, SCHEDULE_CYCLE),
        budget=1.5,
        max_epochs=2,
    )


def assign_default_shards(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Rebalance the shard map stored under ``output`` and use it to assign ``docs`` to ``N_SHARDS`` shards."""
    store = ShardMapStore(
        docs.sparkSession, f"{resolve_output_dir(docs.sparkSession, output)}/shard_maps"
    )
    return store.rebalance(docs, N_SHARDS).assign(docs)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return JaccardJoin(shingle_words=3, percent=90).groups(
        read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document the curriculum uses, and where they occur in training."""
    return build_default_curriculum(read_table(spark, data_dir, "documents")).usage()


def shard_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position within it, balancing shards by size in bytes."""
    assigned = assign_default_shards(
        read_table(spark, data_dir, "documents"), output
    ).select(
        "doc_id",
        record_size().alias("size"),
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        "shard",
        "virtual_slot",
    )
    return add_shard_positions(assigned).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.scores(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    scores = ClassBigramModel.fit(docs.filter(~held_out)).scores(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return CurveSearch(k=5).neighbours(vectors.filter("vec_id % 50 = 0"), vectors)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items that appear in documents, allowing edits to up to a fifth of an item's words."""
    return Decontaminator().leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in every document, using the key from the ``KEY_SETTING`` session config."""
    key = spark.conf.get(KEY_SETTING, EXAMPLE_KEY)
    if key == EXAMPLE_KEY:
        logging.getLogger(__name__).warning(
            "%s is not set: anyone can reverse these pseudonyms", KEY_SETTING
        )
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, export the archive as WARC files and return the records' metadata."""
    output_dir = resolve_output_dir(spark, output)
    archive = ContentArchive(spark, f"{output_dir}/pages").store(
        build_response_records(read_table(spark, data_dir, "pages"))
    )
    write_warc_files(archive.deduplicated(), f"{output_dir}/warc")

    def extract_header_suffix(field: str) -> Column:
        return substring_index(extract_header_field("warc_head", field), ":", -1)

    def extract_page_id(field: str) -> Column:
        return btrim(extract_header_suffix(field), lit(">")).try_cast("long")

    record_type = extract_header_field("warc_head", "WARC-Type")
    has_payload = record_type == "response"
    size = when(has_payload, length("payload")).otherwise(
        extract_header_field("http_head", "Content-Length").cast("long")
    )
    digest = when(has_payload, sha1_base32(col("payload"))).otherwise(
        extract_header_suffix("WARC-Payload-Digest")
    )
    return split_records(read_warc_files(spark, f"{output_dir}/warc")).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        record_type.alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
    )

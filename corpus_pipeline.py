"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
See each stage's operator for how it handles nulls, duplicate rows and empty tables. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.decontamination import Decontaminator
from kerbside.llm.frames import read_table
from kerbside.llm.jaccard import JaccardJoin
from kerbside.llm.queries import build_default_curriculum, assign_default_shards
from kerbside.llm.toxicity import ToxicityModel
from kerbside.sources.scratch import spool


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Keep all if there are no toxic examples."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    The first document of each cluster is kept, as are all documents with no words.
    """
    return JaccardJoin(shingle_words=5, percent=80).keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and order documents according to the training curriculum, dropping those with no words."""
    return build_default_curriculum(docs).arrange(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard, preserving curriculum order within every shard."""
    return assign_default_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs

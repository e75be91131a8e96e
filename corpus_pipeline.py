"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables.
All but the last preserve the input columns. Any column may be null, rows may be duplicated and a table may be
empty; each stage documents how it handles such rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from markbook.llm import decontamination, quality, sharding, simhash
from markbook.llm.queries import (
    NUM_SHARDS,
    SIMHASH_PARAMS,
    read,
    site_levels,
    plan_standard_mix,
)
from markbook.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return quality.drop_low_quality(docs, read(spark, sf_dir, "labels"), *site_levels())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, **SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with the selected words. Texts with no words are dropped."""
    return (
        plan_standard_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `size`, `shard` and `slot` to every row, including duplicates."""
    return sharding.shard(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

"""Queries that run each operator on a full table. The data directory contains `documents`, `embeddings`, `pages`,
`benchmark` and `labels`, each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    row_number,
    sha2,
    size,
    transform,
)

from markbook.llm import (
    decontamination,
    embeddings,
    html_text,
    language,
    language_model,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from markbook.sources.scratch import new_scratch_path

NUM_SHARDS = 8
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
SOURCE_WEIGHTS = [5, 2, 1]


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag documents in the held-out fold, one of `num_folds`. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def site_levels() -> tuple[Column, Column]:
    """Return `source` and `lang` as proxies for host and path, since documents have no URL."""
    return col("source"), col("lang")


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus, with at most two epochs per source. Weights cycle 5, 2, 1 in source name order."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return mixing.plan_mix(
        docs,
        lit(SOURCE_WEIGHTS)[position % len(SOURCE_WEIGHTS)],
        budget=1.5,
        max_epochs=2,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.filter(~held_out(4)))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(4), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps with benchmark items, how many it matches, and how closely."""
    return decontamination.flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of those that match a known pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9) and its connected component."""
    return embeddings.find_near_duplicates(
        read(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    return sharding.shard(
        read(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text and site, and flag whether to keep it."""
    scored = quality.score_quality(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels"),
        *site_levels(),
    )
    return scored.drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    return plan_standard_mix(read(spark, data_dir, "documents")).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six sevenths of the documents."""
    docs = read(spark, data_dir, "documents")
    model = language_model.train(
        docs.filter(~held_out(7)), new_scratch_path(spark, "language-model")
    )
    return language_model.score(docs, model).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return html_text.extract_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    ).drop("html")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking fingerprints within Hamming distance 2."""
    return simhash.near_duplicates(
        read(spark, data_dir, "documents"), **SIMHASH_PARAMS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )

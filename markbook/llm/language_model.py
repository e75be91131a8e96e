"""Train an unpruned n-gram language model on a corpus and score texts with it.

The model grows with the corpus, so no task loads all of it. It is sharded by context into Elias-Fano tries
(`ngram_trie`) in a shared folder. N-grams are shuffled in compressed packets (`parcels`) to the task that has
memory-mapped their shard, and results are shuffled back the same way as one partial sum per document and shard.

Contexts are sharded by their last word, so one task handles the lookups for all orders. Hot words are spread
over several shards, salted by the preceding word. Only the most frequent words are broadcast and assigned short
ids; the rest are identified by hash, and their counts come from a join with the vocabulary.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    when,
)

from markbook.llm import ngram_trie
from markbook.llm.ngram_trie import Trie
from markbook.llm.parcels import (
    PACKET_SCHEMA,
    Route,
    shuffle_packets,
    read_packet_groups,
    pack,
    iter_rows,
    unpack,
    unpack_in_batches,
)
from markbook.llm.rows import checkpoint_and_free
from markbook.llm.texts import prepare_text_for_arrow, chunk_by_bytes
from markbook.sources.folders import Folder
from markbook.sources.scratch import checkpoint

# Bytes of text that a task processes per chunk.
CHUNK_BYTES = 2**22

# Lookup response labels: per-document partial sums, and rare-word terms that still need a unigram probability.
SUMS, RARE = 0, 1

# Shuffled n-grams are larger than their source texts, so scoring is split into this many sequential shuffles.
WAVES = 2

# Scores are summed in fixed point, as multiples of this unit, so the result is independent of summation order.
SCORE_UNIT = 2.0**-20

# End-of-text token, also used to pad the context at the start of a text. Words are never empty, so it can't collide.
END_TOKEN = b""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's location, corpus totals, word id mapping and shard layout.

    `frequent` holds the frequent words' sorted hashes, their ranks, and their counts by rank. The hot word of
    rank r owns shards `[first_shards[r], first_shards[r + 1])`; all other words share those below `first_shards[0]`.
    """

    uri: str
    order: int
    tokens: int
    words: int
    frequent: Broadcast
    first_shards: np.ndarray

    @property
    def shard_count(self) -> int:
        return int(self.first_shards[-1])

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to ids: the rank for frequent words, otherwise the hash itself, which exceeds every rank."""
        (frequent_hashes, ranks, _), ids, sort_order = (
            self.frequent.value,
            hashes.copy(),
            np.argsort(hashes),
        )
        if len(frequent_hashes):
            positions = np.searchsorted(frequent_hashes[:-1], hashes[sort_order])
            ids[sort_order] = np.where(
                frequent_hashes[positions] == hashes[sort_order],
                ranks[positions],
                hashes[sort_order],
            )
        return ids

    def shards(self, contexts: np.ndarray) -> np.ndarray:
        shards = _hash_ids(contexts[-1]) % self.first_shards[0]
        is_hot = contexts[-1] < len(self.first_shards) - 1
        ranks = contexts[-1, is_hot]
        salts = (
            _hash_ids(contexts[-2, is_hot]) % np.diff(self.first_shards)[ranks]
            if len(contexts) > 1
            else 0
        )
        shards[is_hot] = self.first_shards[ranks] + salts
        return shards

    def trie_uri(self, order: int, shard: int) -> str:
        """Return the URI of a shard's trie for `order`. A hot word's shards all use its first shard's bigram trie."""
        if order == 2 and shard >= self.first_shards[0]:
            shard = self.first_shards[
                np.searchsorted(self.first_shards, shard, "right") - 1
            ]
        return f"{self.uri}/tries/{order}-{shard}.arrow"

    def unigram(self, counts):
        """Return unigram probabilities for `counts`, with add-one smoothing over the vocabulary plus one unknown word."""
        return (counts + 1) / (self.tokens + self.words + 1)


def train(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.75,
    strength: float = 1.0,
    frequent_words: int = 2**20,
    shard_tokens: int = 2**20,
) -> LanguageModel:
    """Count all n-grams up to `order` in the full texts and write the model to a new shared `folder`.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token, so a null or empty text
    has one token. Duplicate rows count separately. After a context seen n times with t distinct next words, a word
    seen c times has probability `(c - discount + (strength + discount * t) * p_lower) / (n + strength)`, where
    `p_lower` is its probability at the next lower order. `frequent_words` and `shard_tokens` never affect scores.
    """
    spark = docs.sparkSession
    texts_df = docs.select(prepare_text_for_arrow(docs))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, tokens, _ in _tokenize_batches(batches):
            yield pa.record_batch({"word": hashes, "count": np.bincount(tokens)})

    word_counts_df = texts_df.mapInArrow(count_words, "word long, count long")
    checkpoint_and_free(
        word_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    ).write.parquet(f"{folder}/vocabulary")
    settings_df = spark.sql(
        f"select {order} as `order`, {frequent_words} as frequent_words, {shard_tokens} shard_tokens"
    )
    settings_df.write.parquet(f"{folder}/settings")
    Folder(spark, f"{folder}/tries").create()
    model = load(spark, folder)
    route = Route.to(model.shard_count)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, tokens, lengths in _tokenize_batches(batches):
            ids, id_indices = np.unique(model.ids(hashes), return_inverse=True)
            ngrams, counts = ngram_trie.counted(
                _build_ngrams(id_indices[tokens], lengths, order)
            )
            ngrams = ids[ngrams]
            yield route.send([*ngrams, counts], model.shards(ngrams[:-1]), order)

    def write_tries(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write a shard's tries, deriving each order from the next higher. A hot word's bigram counts are partial.

        They are shuffled twice more: to aggregate them by second word, then to gather them in the word's first shard.
        """
        max_order, shard, step = (part.as_py() for part in key)
        ngrams = np.empty((max_order, 0), np.int64)
        counts = np.empty(0, np.int64)
        packets = (
            packet
            for batch in batches
            for packet in batch["parcel"].drop_null().to_pylist()
        )
        for matrix in unpack_in_batches(packets, 2 * shard_tokens):
            if len(counts):
                matrix = np.hstack(
                    [np.vstack(ngram_trie.sum_ngram_counts(ngrams, counts)), matrix]
                )
            ngrams, counts = matrix[:-1], matrix[-1]
        for length in range(max_order, 1, -1):
            if length > 2 or shard < model.first_shards[0] or step == 2:
                Trie.build(ngrams[-length:], counts, discount, strength).save(
                    model.trie_uri(length, shard)
                )
            elif len(counts):
                bigrams, counts = ngram_trie.sum_ngram_counts(ngrams[-2:], counts)
                yield route.send(
                    [*bigrams, counts],
                    model.shards(bigrams[:1] if step else bigrams[::-1]),
                    2,
                )

    # Write files for empty shards too, so that a missing file is always an error.
    shards_df = spark.range(model.shard_count).selectExpr(
        f"{order}L as label", "id as shard"
    )
    packets_df = texts_df.mapInArrow(count_ngrams, PACKET_SCHEMA)
    for step in range(3):
        packets_df = route.deliver(packets_df)
        packets_df = (
            packets_df
            if step
            else packets_df.unionByName(shards_df, allowMissingColumns=True)
        )
        grouped = packets_df.withColumn("step", lit(step)).groupBy(
            "label", "shard", "step"
        )
        packets_df = grouped.applyInArrow(write_tries, PACKET_SCHEMA)
    if order > 1:
        checkpoint_and_free(packets_df)
    return model


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `train` wrote to `folder`, collecting at most `frequent_words` words to the driver."""
    order, frequent_words, shard_tokens = spark.read.parquet(
        f"{folder}/settings"
    ).first()
    vocabulary_df = spark.read.parquet(f"{folder}/vocabulary").withColumn(
        "octave", floor(log2("count"))
    )
    num_words, num_tokens, min_bucket = 0, 0, 64
    frequency_buckets = (
        vocabulary_df.groupBy("octave").agg(count("*"), F.sum("count")).collect()
    )
    for bucket, bucket_words, bucket_tokens in sorted(frequency_buckets, reverse=True):
        num_words = num_words + bucket_words
        num_tokens = num_tokens + bucket_tokens
        min_bucket = (
            bucket
            if num_words <= min(frequent_words, ngram_trie.SHORT_ID_LIMIT)
            else min_bucket
        )
    frequent_table = (
        vocabulary_df.filter(f"octave >= {min_bucket}")
        .select("word", "count")
        .toArrow()
    )
    hashes, counts = map(
        np.asarray,
        frequent_table.sort_by(
            [("count", "descending"), ("word", "ascending")]
        ).columns,
    )
    hot_counts = counts[4 * counts > shard_tokens]
    first_shards = np.cumsum(
        [
            max(1, math.ceil((num_tokens - hot_counts.sum()) / shard_tokens)),
            *-(-hot_counts // shard_tokens),
        ]
    )
    broadcast_words = spark.sparkContext.broadcast(
        (np.sort(hashes), np.argsort(hashes), counts)
    )
    return LanguageModel(
        Folder(spark, folder).uri(),
        order,
        num_tokens,
        num_words,
        broadcast_words,
        first_shards,
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, unigram_score, score)` for every input row, including duplicates.

    `score` is the log10 probability of the full text and its end token; `unigram_score` is the same without context.
    `n_known` is the number of in-vocabulary tokens. Null texts are scored as empty strings.
    """
    chunks_df = checkpoint(_encode(docs, model))
    vocabulary_df = docs.sparkSession.read.parquet(f"{model.uri}/vocabulary")
    unigram = when(col("is_rare"), model.unigram(coalesce("count", lit(0))))
    wave_dfs = (
        chunks_df.filter(pmod(expr("hash(docs[0].row)"), lit(WAVES)) == wave)
        for wave in range(WAVES)
    )
    num_result_shards = chunks_df.count() // WAVES + 1
    term_dfs = (
        _aggregate_scores(
            _lookup_ngrams(_build_lookup_requests(df, model), model, num_result_shards)
        )
        for df in wave_dfs
    )
    totals_df = (
        reduce(DataFrame.union, map(checkpoint_and_free, term_dfs))
        .join(vocabulary_df, "word", "left")
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(unigram)).alias("rare_unigram"),
            F.sum(
                coalesce(
                    rint(log10(col("seen") + col("backoff") * unigram) / SCORE_UNIT),
                    "units",
                )
            ),
        )
        .toDF("row", "rare_known", "rare_unigram", "units")
    )
    return (
        chunks_df.select(inline("docs"))
        .join(totals_df, "row")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "known + rare_known as n_known",
            "unigram + coalesce(rare_unigram, 0) as unigram_score",
            f"units * {SCORE_UNIT}D as score",
        )
    )


def _encode(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Encode texts as chunks of packed word `ids`, with each document's `row` id and frequent-word totals in `docs`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_unigrams = np.append(np.log10(model.unigram(model.frequent.value[2])), 0)
        for rows, hashes, tokens, lengths in _tokenize_batches(batches):
            ids, row_starts, num_frequent = (
                model.ids(hashes)[tokens],
                np.cumsum(lengths) - lengths,
                len(log_unigrams) - 1,
            )
            sums = [
                np.add.reduceat(values, row_starts)
                for values in (
                    ids < num_frequent,
                    log_unigrams[np.minimum(ids, num_frequent)],
                )
            ]
            fields = [rows["row"], rows["doc_id"], lengths, *sums]
            doc_structs = pa.StructArray.from_arrays(
                fields, ["row", "doc_id", "n_tokens", "known", "unigram"]
            )
            yield pa.record_batch(
                {
                    "docs": pa.ListArray.from_arrays([0, len(rows)], doc_structs),
                    "ids": [pack([ids])],
                }
            )

    indexed_df = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        prepare_text_for_arrow(docs),
    )
    return indexed_df.mapInArrow(
        encode,
        "docs array<struct<row long, doc_id long, n_tokens long, known long, unigram double>>, ids binary",
    )


def _build_lookup_requests(chunks_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Build request packets of document row ids and their n-grams, routed by model shard."""
    route = Route.to(model.shard_count)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_row, lengths, ids in iter_rows(batches):
            ngrams = _build_ngrams(unpack(ids)[0], np.array(lengths), model.order)
            rows = np.repeat(first_row + np.arange(len(lengths)), lengths)
            yield route.send(
                [rows, *ngrams],
                model.shards(ngrams[: max(model.order - 1, 1)]),
                model.order,
            )

    return route.deliver(
        chunks_df.selectExpr(
            "docs[0].row as first_row", "docs.n_tokens", "ids"
        ).mapInArrow(build_requests, PACKET_SCHEMA)
    )


def _lookup_ngrams(
    requests_df: DataFrame, model: LanguageModel, num_result_shards: int
) -> DataFrame:
    """Look up n-grams and return `SUMS` and `RARE` packets, routing all of a document's terms to one result shard."""
    route = Route.to(num_result_shards)

    def build_response(
        label: int, rows: np.ndarray, *values: np.ndarray
    ) -> pa.RecordBatch:
        # Keep adjacent rows together and sorted so that their ids pack as small deltas.
        sort_order = np.argsort(rows, stable=True)
        return route.send(
            [column[sort_order] for column in (rows, *values)],
            _hash_ids(rows[sort_order] // 16) % num_result_shards,
            label,
        )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigrams = np.append(model.unigram(model.frequent.value[2]), 1)
        for _, shard, matrices in read_packet_groups(batches):
            tries = {
                n: Trie.open(model.trie_uri(n, shard))
                for n in range(2, model.order + 1)
            }
            for requests in matrices:
                rows, words, partial_prob, backoff = (
                    requests[0],
                    requests[-1],
                    np.zeros(requests.shape[1]),
                    np.ones(requests.shape[1]),
                )
                for length, trie in tries.items():
                    discounted_prob, weight = trie.look_up(requests[-length:])
                    partial_prob, backoff = (
                        discounted_prob + weight * partial_prob,
                        weight * backoff,
                    )
                is_rare = words >= len(unigrams) - 1
                scores = np.log10(
                    partial_prob + backoff * unigrams[np.where(is_rare, -1, words)]
                )
                units = np.rint(scores / SCORE_UNIT).astype(np.int64) * ~is_rare
                row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
                yield build_response(
                    SUMS, rows[row_starts], -np.add.reduceat(units, row_starts)
                )
                if is_rare.any():
                    yield build_response(
                        RARE,
                        *(
                            column[is_rare].view(np.int64)
                            for column in (rows, words, partial_prob, backoff)
                        ),
                    )

    # Any number of tasks can memory-map the same shard, so requests for a hot shard can span partitions.
    return route.deliver(
        shuffle_packets(requests_df).mapInArrow(process_requests, PACKET_SCHEMA)
    )


def _aggregate_scores(responses_df: DataFrame) -> DataFrame:
    """Aggregate responses into a few partial `units` sums per document, plus one row per rare `word` occurrence."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, _, matrices in read_packet_groups(batches):
            for matrix in matrices:
                if label == RARE:
                    columns = [
                        *matrix[:2],
                        pa.nulls(matrix.shape[1], pa.float64()),
                        *matrix[2:].view(float),
                    ]
                else:
                    (rows,), units = ngram_trie.sum_ngram_counts(matrix[:1], -matrix[1])
                    # Use the row id as a dummy join key: it never matches a word hash and avoids null-key skew.
                    columns = [
                        rows,
                        rows,
                        units.astype(float),
                        *[pa.nulls(len(rows), pa.float64())] * 2,
                    ]
                yield pa.record_batch(
                    columns, ["row", "word", "units", "seen", "backoff"]
                )

    schema = "row long, word long, units double, seen double, backoff double"
    return (
        shuffle_packets(responses_df)
        .mapInArrow(aggregate_partition, schema)
        .withColumn("is_rare", isnull("units"))
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield `(rows, distinct word hashes, each token's index into the hashes, token count per row)` per chunk."""
    for batch in batches:
        for first_row, texts in chunk_by_bytes(batch["text"], CHUNK_BYTES):
            # Append a space so that splitting produces exactly one empty token, at the end.
            padded = pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), END_TOKEN, b" "
            ).view(pa.string())
            token_lists = pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(pc.ascii_lower(padded))
            )
            tokens = token_lists.flatten().view(pa.binary()).dictionary_encode()
            lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
            words = tokens.dictionary.to_numpy(zero_copy_only=False)
            yield batch.slice(first_row, len(texts)), _hash_words(
                words
            ), tokens.indices.to_numpy(), lengths


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64) >> 2).astype(
        np.int64
    ) | 1 << 62


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32).view(np.int64)


def _build_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Build an `(order, len(ids))` matrix of the n-gram ending at each token. `lengths` gives the tokens per text."""
    ngrams = np.tile(ids, (order, 1))
    end_token_id = ids[-1]
    for row in reversed(range(order - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, np.cumsum(lengths) - lengths] = end_token_id
    return ngrams

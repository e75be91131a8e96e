"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts map-side and shuffles only the partial sums. The model is a single
broadcast matrix of log probabilities, which prediction multiplies by a sparse count matrix.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from markbook.llm.texts import decode_texts, prepare_text_for_arrow, chunk_by_bytes

UNDETERMINED = "und"

# Size limit for the collected and broadcast matrix: 256 languages at 2^17 buckets, or 128 MB.
MAX_MODEL_CELLS = 2**25

# Characters processed per window. Bounds the memory used for n-grams regardless of text length.
CHARACTERS_AT_ONCE = 2**17

# Sentinel bucket that holds document counts instead of n-gram counts during training.
DOCUMENTS = -1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int
    hash_bits: int


def train(
    docs: DataFrame, longest_ngram: int = 3, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full text of every row with non-null `text` and `lang`. Duplicate rows count separately."""
    labelled_df = docs.filter("lang is not null and text is not null")
    labelled_df = labelled_df.select(
        col("lang").cast("string"), prepare_text_for_arrow(labelled_df)
    )
    max_languages = MAX_MODEL_CELLS >> hash_bits
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"{hash_bits} hash bits allow {max_languages} languages; use fewer bits"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = np.zeros((len(languages), 1 << hash_bits), np.int64)
        doc_counts = Counter()
        label_by_language = {
            language: label for label, language in enumerate(languages)
        }
        for batch in batches:
            labels = np.array(
                [label_by_language[language] for language in batch["lang"].to_pylist()],
                np.int64,
            )
            doc_counts.update(labels.tolist())
            for rows, buckets, counts in count_ngrams(
                batch["text"], longest_ngram, hash_bits
            ):
                np.add.at(
                    ngram_counts.reshape(-1),
                    (labels[rows] << hash_bits) + buckets,
                    counts,
                )
        cells = np.nonzero(ngram_counts)
        for columns in (
            [*cells, ngram_counts[cells]],
            [doc_counts, [DOCUMENTS] * len(doc_counts), doc_counts.values()],
        ):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in columns],
                ["label", "bucket", "count"],
            )

    counts_df = (
        labelled_df.mapInArrow(count_partition, "label long, bucket long, count long")
        .groupBy("label", "bucket")
        .sum("count")
    )
    labels, buckets, counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    count_matrix = np.zeros((len(languages), (1 << hash_bits) + 1), np.float32)
    count_matrix[labels, buckets] = counts
    doc_counts = count_matrix[:, DOCUMENTS]
    smoothed = count_matrix[:, :DOCUMENTS] + np.float32(smoothing)
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        longest_ngram,
        hash_bits,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most probable language of the full `text`, and `score`, its posterior probability.

    Null texts and texts without letters get "und" with score 0, as do all texts if the training set was
    empty. Ties are broken by language name in ascending order.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors.astype(float)
    longest_ngram = model.longest_ngram
    hash_bits = model.hash_bits

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_joint = np.tile(log_priors, (len(texts), 1))
        for rows, buckets, counts in count_ngrams(texts, longest_ngram, hash_bits):
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            for label, weights in enumerate(broadcast_weights.value):
                log_joint[rows[row_starts], label] += np.add.reduceat(
                    weights[buckets] * counts, row_starts
                )
        best_labels = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if log_joint.size:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in decode_texts(texts)]
            )
            log_joint = log_joint[has_letters]
            best_labels[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages[best_labels], pa.string()), scores],
            ["lang_pred", "score"],
        )

    prediction = predict(prepare_text_for_arrow(docs))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def count_ngrams(
    texts: pa.Array, longest_ngram: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield partial `(rows, buckets, counts)`, sorted by row, that sum to the sparse text-by-bucket count matrix.

    Texts are lowercased and padded with a space on each side.
    """
    for first_row, chunk in chunk_by_bytes(texts, CHARACTERS_AT_ONCE):
        padded = [f" {text.lower()} " for text in decode_texts(chunk)]
        end_offsets = np.cumsum([len(text) for text in padded])
        code_points = np.frombuffer(
            ("".join(padded) + " " * longest_ngram).encode("utf-32-le"), np.uint32
        )
        for start in range(0, end_offsets[-1], CHARACTERS_AT_ONCE):
            stop = min(start + CHARACTERS_AT_ONCE, end_offsets[-1])
            rows = np.repeat(
                np.arange(len(padded)),
                np.diff(end_offsets.clip(start, stop), prepend=start),
            )
            remaining_chars = end_offsets[rows] - np.arange(start, stop)
            row_offsets = (rows << hash_bits).astype(
                np.min_scalar_type(len(padded) << hash_bits)
            )
            hashes = np.zeros(stop - start, np.uint32)
            cells = []
            for offset in range(longest_ngram):
                hashes = (
                    hashes
                    ^ (hashes >> 15)
                    ^ code_points[start + offset : stop + offset]
                ) * np.uint32(0x9E3779B1)
                cells.append(
                    (row_offsets | (hashes >> (32 - hash_bits)))[
                        remaining_chars > offset
                    ]
                )
            cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            cells = cells.astype(np.int64)
            yield first_row + (cells >> hash_bits), cells & (
                (1 << hash_bits) - 1
            ), counts

"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

N-grams are represented as a matrix of word ids with one row per position. Each trie level has two monotone
sequences: `pointers` maps each parent to its first child, and `children` stores each word as an offset from
the previous parent's last value. A child lookup is therefore a successor search relative to its context.

Each n-gram stores its discounted probability and each context stores its backoff weight (interpolated absolute
discounting), both quantized to one byte. A shard is an Arrow file that is memory-mapped rather than loaded.
"""

import uuid
from dataclasses import fields
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from markbook.llm.elias_fano import EliasFano

# Code c decodes to the probability 10^-(c / 64)^2: resolution is finest near 1, and the range is 15 decades.
CODES_PER_UNIT = 64
PROBABILITIES = 10 ** -((np.arange(256) / CODES_PER_UNIT) ** 2)

# Word ids below this limit are frequency ranks; the rest are hashes.
SHORT_ID_LIMIT = 2**24


def counted(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. Small ids are bit-packed into a single sort key."""
    bits = int(ngrams.max(initial=0)).bit_length()
    if bits * len(ngrams) > 63:
        return sum_ngram_counts(ngrams, np.ones(ngrams.shape[1], np.int64))
    keys, counts = np.unique(
        reduce(lambda acc, column: acc << bits | column, ngrams), return_counts=True
    )
    return keys >> bits * np.arange(len(ngrams))[::-1, None] & ((1 << bits) - 1), counts


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the sum of `counts` for each."""
    vocab, encoded = _dictionary_encode(ngrams)
    encoded, counts = _sum_encoded_counts(encoded, counts, len(vocab))
    return vocab[encoded], counts


class Trie:
    """The trie for one shard. When opened from a file, its `arrays` are zero-copy views of the file's contents."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.sequences = {
            name: EliasFano(
                *(arrays[f"{name}.{field.name}"] for field in fields(EliasFano))
            )
            for name in {name.partition(".")[0] for name in arrays if "." in name}
        }

    @classmethod
    def build(
        cls, ngrams: np.ndarray, counts: np.ndarray, discount: float, strength: float
    ) -> "Trie":
        """Build a trie from n-grams, which may contain duplicates. All n-grams of each context must be included."""
        vocab, encoded = _dictionary_encode(ngrams)
        encoded, counts = _sum_encoded_counts(
            _permute_word_ids(len(vocab))[encoded], counts, len(vocab)
        )
        sequences = {"ranks": vocab[vocab < SHORT_ID_LIMIT]}
        parents = encoded[0]
        parent_count = len(vocab)
        for level, column in enumerate(encoded[1:], 1):
            is_new = _run_start_mask(parents) | _run_start_mask(column)
            contexts = parents[is_new]
            child_words = column[is_new]
            fan_outs = np.bincount(contexts, minlength=parent_count)
            deltas = np.where(
                _run_start_mask(contexts),
                child_words + 1,
                np.diff(child_words, prepend=0),
            )
            sequences[f"pointers{level}"] = np.append(0, np.cumsum(fan_outs))
            sequences[f"children{level}"] = np.append(0, np.cumsum(deltas))
            parents = np.cumsum(is_new) - 1
            parent_count = len(child_words)
        totals = np.bincount(contexts, counts, len(fan_outs)) + strength
        backoffs = np.divide(
            strength + discount * fan_outs,
            totals,
            out=np.ones(len(totals)),
            where=fan_outs > 0,
        )
        arrays = {
            "seen": _quantize((counts - discount) / totals[contexts]),
            "backoff": _quantize(backoffs),
        }
        for name, values in sequences.items():
            arrays |= {
                f"{name}.{field}": array
                for field, array in vars(EliasFano.encode(values)).items()
            }
        return cls({**arrays, "hashes": vocab[vocab >= SHORT_ID_LIMIT]})

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a shard on a mounted file system. Remote shards can't be mapped and are downloaded instead."""
        fs, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        )
        batch = pa.ipc.open_file(source).get_batch(0)
        return cls({name: batch[name].values.to_numpy() for name in batch.column_names})

    def save(self, uri: str) -> None:
        """Write the shard atomically. Task retries produce identical content."""
        fs, path = _resolve_filesystem(uri)
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in self.arrays.items()
        }
        batch = pa.record_batch(columns)
        staging_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(staging_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(staging_path, path)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `(seen, backoff)`, where `P(n-gram) = seen + backoff * P(n-gram without its first word)`."""
        encoded = self._numbers(ngrams)
        seen = np.zeros(ngrams.shape[1])
        backoff = np.ones(ngrams.shape[1])
        active = np.flatnonzero(encoded[0] >= 0)
        nodes = encoded[0][active]
        for level, column in enumerate(encoded[1:], 1):
            if level == len(encoded) - 1:
                backoff[active] = PROBABILITIES[self.arrays["backoff"][nodes]]
            matched = np.flatnonzero(column[active] >= 0)
            active = active[matched]
            nodes = self._children(
                level, nodes[matched].astype(np.int64), column[active]
            )
            matched = np.flatnonzero(nodes >= 0)
            active, nodes = active[matched], nodes[matched]
        seen[active] = PROBABILITIES[self.arrays["seen"][nodes]]
        return seen, backoff

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each parent's child for the given word, or -1. Queries are deduplicated and run in storage order."""
        queries, inverse = np.unique(parents << 32 | words, return_inverse=True)
        is_new = _run_start_mask(queries >> 32)
        contexts = queries[is_new] >> 32
        context_idx = np.cumsum(is_new) - 1
        pointers = self.sequences[f"pointers{level}"]
        children = self.sequences[f"children{level}"]
        bases = children.values_at(pointers.values_at(contexts))
        ends = pointers.values_at(contexts + 1)
        positions, is_match = children.successors(
            bases[context_idx] + (queries & 0xFFFFFFFF) + 1
        )
        return np.where(is_match & (positions <= ends[context_idx]), positions - 1, -1)[
            inverse
        ]

    def _numbers(self, ids: np.ndarray) -> np.ndarray:
        """Map global word ids to shard-local ids, or -1 for words not in this shard."""
        by_rank, by_hash = self._numbering
        local_ids = by_rank.take(ids, mode="clip")
        hashed_idx = np.nonzero(ids >= SHORT_ID_LIMIT)
        start, stop = (
            np.searchsorted(self.arrays["hashes"], ids[hashed_idx], side)
            for side in ("left", "right")
        )
        local_ids[hashed_idx] = by_hash[np.where(start < stop, start, -1)]
        return local_ids

    @cached_property
    def _numbering(self) -> tuple[np.ndarray, np.ndarray]:
        ranks = self.sequences["ranks"].values()
        local_ids = _permute_word_ids(len(ranks) + len(self.arrays["hashes"]))
        by_rank = np.full(ranks.max(initial=0) + 2, -1, np.int32)
        by_rank[ranks] = local_ids[: len(ranks)]
        return by_rank, np.append(local_ids[len(ranks) :], -1)


def _permute_word_ids(vocab_size: int) -> np.ndarray:
    """Permute the ids of a sorted vocabulary. In frequency order, children would cluster in a few search buckets."""
    return np.arange(vocab_size) * 2_654_435_761 % max(vocab_size, 1)


def _sum_encoded_counts(
    encoded: np.ndarray, counts: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = encoded[0]
    for column in encoded[1:]:
        if (int(keys.max(initial=0)) + 1) * vocab_size >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + column
    order = np.argsort(keys)
    starts = np.flatnonzero(_run_start_mask(keys[order]))
    return encoded.take(order[starts], axis=1), np.add.reduceat(counts[order], starts)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and the n-grams encoded as indices into it."""
    codes, vocab = pd.factorize(ngrams.ravel(), sort=True, size_hint=2**16)
    return vocab, codes.reshape(ngrams.shape)


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.sqrt(np.abs(np.log10(probabilities))) * CODES_PER_UNIT)
        .clip(0, 255)
        .astype(np.uint8)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition(":")
    return (
        (LocalFileSystem(), path)
        if scheme == "file"
        else FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    )

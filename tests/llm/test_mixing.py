import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from markbook.llm import mixing, queries, rows
from markbook.llm.expressions import permute_index
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first
from tests.support import collect_sorted


def size_of(text):
    return len((text or "").encode().split())


def compute_reference_targets(source_sizes):
    """Compute the standard mix's per-source targets, redistributing the excess until none exceeds its cap."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: [5, 2, 1][n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if scale * weight > 2 * source_sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_sampled_word_counts_match_source_targets(monkeypatch):
    monkeypatch.setattr(rows, "NUMBERS_PER_ROW", 7)
    rng = random.Random(1)
    sources = ["a", "a", "a", "b", "B", "Ａ", "\U0001d400", None]
    input_rows = [
        (n, "w " * rng.randint(0, 900), None, rng.choice(sources)) for n in range(300)
    ]
    input_rows += [
        *EDGE_CASE_ROWS,
        (1, "", None, "empty"),
        (2, "w\n" * 100_000, None, "b"),
        *[(3, "w " * 99, None, "a")] * 50,
    ]
    source_sizes = Counter()
    for _, text, _, source in input_rows:
        source_sizes[source] += size_of(text)
    actual = collect_sorted(queries.plan_standard_mix(documents(input_rows)).usage())
    targets = compute_reference_targets(source_sizes)
    sampled_counts = Counter()
    assert sort_nulls_first(row[:2] for row in actual) == sort_nulls_first(
        (row[0], size_of(row[1])) for row in input_rows
    )
    for _, doc_size, source_size, target, sampled_words, source in actual:
        epochs = int(target // max(source_size, 1))
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert epochs * doc_size <= sampled_words <= min(epochs + 1, 2) * doc_size
        sampled_counts[source] += sampled_words
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        collect_sorted(
            queries.plan_standard_mix(
                documents(input_rows[::-1]).repartition(2)
            ).usage()
        )
        == actual
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(everything_crowded):
    rng = random.Random(2)
    input_rows = [
        (
            n,
            "\n".join(f"{n}.{k}" for k in range(rng.randint(1, 40))),
            None,
            "abcd"[n % 4],
        )
        for n in range(240)
    ]
    weight = expr("map('a', 9, 'b', 3, 'c', 1, 'x', -1)[source]")
    mix = mixing.plan_mix(
        documents(input_rows), weight, block_words=8, shard_blocks=100
    )
    sampled_counts = Counter(
        dict(collect_sorted(mix.usage().filter("taken > 0"), "doc_id", "taken"))
    )
    blocks = collect_sorted(mix.blocks())
    words_by_block = [
        [word for text in texts for word in text.split()] for *_, texts in blocks
    ]
    assert [block[:2] for block in blocks] == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    assert (
        max(map(len, words_by_block)) == 8
        and sum(len(words) < 8 for words in words_by_block) <= 6
    )
    occurrences = Counter(
        (word, block[3])
        for block, words in zip(blocks, words_by_block)
        for word in words
    )
    assert (
        set(occurrences.values()) == {1}
        and Counter(int(word.split(".")[0]) for word, _ in occurrences)
        == sampled_counts
    )

    shard_source_counts = [
        Counter(source for shard, _, source, *_ in blocks if shard == n)
        for n in range(len(blocks) // 100)
    ]
    assert (
        all(
            set(counts) == set("abc") and 35 < counts["a"] < 65
            for counts in shard_source_counts
        )
        and shard_source_counts[0] != shard_source_counts[1]
    )

    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    assert Counter(
        word for (text,) in collect_sorted(mixed_df, "text") for word in text.split()
    ) == Counter(w for w, _ in occurrences)
    assert collect_sorted(mixed_df.filter("source = 'a'")) == sorted(
        2 * collect_sorted(mix.docs.filter("source = 'a'"))
    )


def test_permute_index_shuffles_ranges_of_any_size(spark):
    indices_df = spark.range(1, 40).selectExpr(
        "id * id as count", "explode(sequence(0, id * id - 1)) as index"
    )
    permuted_df = indices_df.withColumn(
        "image", permute_index(col("index"), col("count"), lit(5))
    )
    assert collect_sorted(permuted_df, "count", "image") == collect_sorted(indices_df)
    assert abs(permuted_df.filter("count = 39 * 39").corr("index", "image")) < 0.1


@pytest.mark.parametrize("table", [[], [(1, None)]])
def test_input_without_words_produces_empty_mix(table):
    mix = queries.plan_standard_mix(documents(table))
    assert (
        collect_sorted(mix.usage()) == [(1, 0, 0, 0, 0, None)] * len(table)
        and mix.documents().collect() == []
    )

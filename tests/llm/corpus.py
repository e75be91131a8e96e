"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Internal and output column names used by the operators that may collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "part",
    "count",
    "words",
    "node",
    "score",
    "Shard",
    "salt",
    "tokens",
    "quality",
]

EDGE_CASE_ROWS = [
    (900, None, "en", "a"),
    (901, "", "en", None),
    (902, " \t\n\x0b\x0c\r", None, "a"),
    (903, "One", "en", "b"),
    (904, "ÉTÉ\u00a0x \U0001d400\u2003y", None, None),
    (905, "same id same text here", "en", "a"),
    (905, "same id same text here", "en", "a"),
    (905, "same id and another text", "en", "b"),
    (None, "no id at all for this", "en", "a"),
    (None, None, None, None),
    (-(2**63), "the lowest id there is", "en", "b"),
]


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi tu ren sha vo di pel ar",
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(rows) -> DataFrame:
    """Build a three-partition DataFrame from rows of up to four values, adding columns with conflicting names."""
    df = make_df(DOCUMENTS_SCHEMA, [(*row, *[None] * (4 - len(row))) for row in rows])
    return df.selectExpr(
        "*", *(f"'own {name}' as {name}" for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def sort_nulls_first(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(num_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node in the undirected graph defined by `edges`."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def min_non_null_id(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)

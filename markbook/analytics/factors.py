"""Extract common market factors with a truncated SVD of the ticker-by-date return matrix."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from markbook.analytics.series import collect_distinct_days, pack_series, to_matrix
from markbook.sources.scratch import checkpoint

SCHEMA = "ticker string, factor int, loading double, singular_value double, explained_share double"

# Numerical rank cutoff: eigenvalues below this fraction of the trace are treated as rounding noise.
RANK_TOLERANCE = 1e-13


def return_factors(
    returns: DataFrame, num_factors: int = 3, clip: float = 0.2
) -> DataFrame:
    """Compute each ticker's loadings on the leading factors of clipped, uncentred returns. Missing returns are 0.

    The matrix is tall and skinny. The first pass aggregates its date-by-date Gram matrix, whose size is independent
    of the number of tickers, and the second projects each ticker onto that matrix's eigenvectors.
    """
    clipped = greatest(least("log_return", lit(clip)), lit(-clip))
    series = checkpoint(pack_series(returns.withColumn("log_return", clipped)))
    days = collect_distinct_days(series)
    gram = _compute_gram_matrix(series, days)
    trace = gram.trace()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > RANK_TOLERANCE * trace)[::-1][
        :num_factors
    ]
    singular_values, eigenvectors = (
        np.sqrt(eigenvalues[top_indices]),
        eigenvectors[:, top_indices],
    )

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = to_matrix(batch, days) @ eigenvectors / singular_values
            for index, value in enumerate(singular_values):
                yield batch[["ticker"]].assign(
                    factor=index + 1,
                    loading=loadings[:, index],
                    singular_value=value,
                    explained_share=value**2 / trace,
                )

    return series.mapInPandas(project, SCHEMA)


def _compute_gram_matrix(
    series: DataFrame, days: np.ndarray, rows_per_block: int = 16
) -> np.ndarray:
    """Compute R'R by summing per partition, then per row block, so no single task merges all partial matrices."""
    schema = "first_row int, cells array<double>"

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((len(days), len(days)))
        for batch in batches:
            matrix = to_matrix(batch, days)
            gram += matrix.T @ matrix
        for start in range(0, len(days), rows_per_block):
            yield pd.DataFrame(
                {
                    "first_row": [start],
                    "cells": [gram[start : start + rows_per_block].ravel()],
                }
            )

    def sum_block(
        key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(
            {
                "first_row": [key[0]],
                "cells": [sum(sum(batch["cells"]) for batch in batches)],
            }
        )

    blocks = (
        series.mapInPandas(sum_partition, schema)
        .groupBy("first_row")
        .applyInPandas(sum_block, schema)
    )
    entries = blocks.toArrow().sort_by("first_row")["cells"].combine_chunks().flatten()
    return entries.to_numpy().reshape(len(days), len(days))

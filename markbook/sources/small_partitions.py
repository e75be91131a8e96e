"""Write Parquet tables that have a large number of small partitions.

On a mounted file system, Hadoop spawns a process to set permissions on every directory and file, which takes far
longer than writing a few hundred rows. In that case, tasks write through Arrow using Spark's partition layout.
"""

import os
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from markbook.sources.folders import Folder


def write_small_partitions(
    df: DataFrame, partition_cols: Sequence[str], path: str
) -> None:
    """Write the `rows` array of each row in `df` to its own partition directory under the new folder `path`.

    The values of `partition_cols` form the directory names, so they must be valid in file names. Each file is
    written atomically under a fixed name, so task retries don't create duplicates.
    """
    folder = Folder(df.sparkSession, path)
    scheme, _, root = folder.uri().partition(":")
    if scheme != "file":
        df.selectExpr(*partition_cols, "inline(rows)").write.partitionBy(
            *partition_cols
        ).parquet(path)
        return

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_values, rows in zip(
                batch.select(partition_cols).to_pylist(), batch["rows"]
            ):
                directory = os.path.join(
                    root,
                    *(f"{name}={value}" for name, value in partition_values.items()),
                )
                os.makedirs(directory, exist_ok=True)
                temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
                table = pa.Table.from_struct_array(rows.values)
                with pa.OSFile(temp_path, "wb") as file:
                    pq.write_table(
                        table, file, store_schema=False, store_decimal_as_integer=True
                    )
                os.replace(temp_path, f"{directory}/part-00000.parquet")
            yield batch.select(partition_cols)

    folder.create()
    df.mapInArrow(write_batches, df.select(*partition_cols).schema).write.format(
        "noop"
    ).mode("append").save()

"""Write one named text file per row from the executors.

Spark's built-in text sink chooses its own file names, so this module uses Arrow file systems: a shared
mount, `hdfs://`, `s3://` or `gs://`.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from markbook.sources.folders import Folder


def write_text_files(df: DataFrame, output_dir: str, path: str, text: str) -> DataFrame:
    """Write each row's `text` column to its relative `path` under `output_dir`, returning the rows unchanged.

    Writes are lazy and run when the result is evaluated. Each file is written atomically and overwrites
    any existing one, so task retries and reruns are idempotent.
    """
    root_uri = Folder(df.sparkSession, output_dir).uri().replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if root_uri.startswith("file:"):
            filesystem = fs.LocalFileSystem()
            base_path = root_uri.removeprefix("file:")
        else:
            filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        filesystem.create_dir(base_path)
        for batch in batches:
            for relative_path, content in zip(
                batch[path].to_pylist(), batch[text].to_pylist()
            ):
                if ".." in relative_path.split("/"):
                    raise ValueError(
                        f"{relative_path!r} lies outside the output folder"
                    )
                if "/" in relative_path:
                    filesystem.create_dir(
                        f"{base_path}/{relative_path.rpartition('/')[0]}"
                    )
                temp_path = f"{base_path}/.draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.encode())
                filesystem.move(temp_path, f"{base_path}/{relative_path}")
            yield batch

    return df.mapInArrow(write_partition, df.schema)

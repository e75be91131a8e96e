"""Tests for temporary storage of intermediate results."""

from markbook.sources.folders import Folder
from markbook.sources.scratch import (
    set_aside_noting,
    get_scratch_root,
    materialize_as_parquet,
)
from tests.support import collect_sorted


def test_temporary_materialization_cleans_up_only_its_own_files(spark):
    other_df = materialize_as_parquet(spark.range(2), "numbers")
    scratch_root = Folder(spark, get_scratch_root(spark))
    with set_aside_noting(spark.range(3), "numbers", two="id = 2", three="id = 3") as (
        temp_df,
        flags,
    ):
        assert collect_sorted(temp_df) == [(0,), (1,), (2,)] and flags == {
            "two": True,
            "three": False,
        }
        [temp_dir_name] = {path.split("/")[-2] for path in temp_df.inputFiles()}
        assert scratch_root.has(temp_dir_name)
    assert not scratch_root.has(temp_dir_name) and collect_sorted(other_df) == [
        (0,),
        (1,),
    ]

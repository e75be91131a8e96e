import random

import pytest

import corpus_pipeline
from markbook.llm import queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, collect_sorted


def write_corpus(output_dir, docs, labels, benchmark_items):
    tables = {
        "documents": docs.selectExpr("*", "bigint(length(text)) as n_chars"),
        "labels": make_df("doc_id long, quality int", labels),
        "benchmark": make_df("item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 30)
    clean = {n: generate_text(rng, rng.randint(150, 400)) for n in range(60)}
    clean[60] = generate_text(rng, 20_000)
    low_quality = {
        100 + n: f"{generate_text(rng, 1).upper()}!! " * rng.randint(50, 400)
        for n in range(30)
    }
    duplicates = {
        200: clean[0],
        201: clean[1].replace(" ", "  ", 1),
        202: clean[60] + " end",
    }
    contaminated = {
        300: f"{generate_text(rng, 100)} {benchmark_item} {generate_text(rng, 100)}"
    }
    rows = [
        (n, text, "en", "ab"[n % 2])
        for n, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    labels = [(n, int(n in clean)) for n in [*clean, *low_quality] if n % 3]
    write_corpus(
        tmp_path, make_df(DOCUMENTS_SCHEMA, rows), labels, [(1, benchmark_item)]
    )

    docs, dropped_ids = queries.read(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {
                n
                for (n,) in set(collect_sorted(input_docs, "doc_id"))
                - set(collect_sorted(docs, "doc_id"))
            }
        )
    assert dropped_ids[:3] == [set(low_quality), set(duplicates), set(contaminated)]
    word_count = sum(len(text.split()) for (text,) in collect_sorted(docs, "text"))
    assert word_count == pytest.approx(
        1.5 * sum(len(text.split()) for text in clean.values()), abs=1
    )
    assert collect_sorted(
        corpus_pipeline.assign_shards(spark, docs, str(tmp_path)), *docs.columns
    ) == collect_sorted(docs)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    write_corpus(tmp_path, documents(rows), [], [])
    actual = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "shard", "slot", "text", "key"
    )
    assert bool(actual) == bool(rows) and len({row[:2] for row in actual}) == len(
        actual
    )
    assert all(text.strip() and key == "own key" for _, _, text, key in actual)

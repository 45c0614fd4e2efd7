import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from changemill.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    preserves_other_columns,
    generate_text,
    collect_records,
)

# Synthetic documents: clean, low-quality, duplicate and benchmark-contaminated.
BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_ROWS = [
    (x, generate_text(x, 200), "large" if x % 8 else "small") for x in range(80)
] + [(80, generate_text(80, 9000), None)]
LOW_QUALITY_ROWS = [
    (x, generate_text(x, 200).upper().replace(" ", "!! "), "large")
    for x in range(100, 130)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[1][1], "small"),
    (201, replace_words(CLEAN_ROWS[80][1], 5), "large"),
    CLEAN_ROWS[2],
]
CONTAMINATED_ROWS = [(300, f"{generate_text(300, 200)} {BENCHMARK_ITEM}", "large")]


def write_tables(data_dir, labels, benchmark_items):
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    item_schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=label_schema),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table(
            [list(range(len(benchmark_items))), benchmark_items], schema=item_schema
        ),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_returns_expected_rows_and_preserves_other_columns(spark, tmp_path):
    write_tables(
        tmp_path,
        {row[0]: 1 for row in CLEAN_ROWS[:60]}
        | {row[0]: 0 for row in LOW_QUALITY_ROWS[:20]},
        [BENCHMARK_ITEM],
    )
    input_df = docs_df = make_documents_df(
        spark,
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS,
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        results.append(collect_records(docs_df))

    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row["doc_id"] for row in rows if row["doc_id"] in range(1000))
        for rows in results
    )
    assert filtered == Counter(
        row[0] for row in CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    )
    assert deduplicated == Counter(row[0] for row in CLEAN_ROWS + CONTAMINATED_ROWS)
    assert decontaminated == Counter(row[0] for row in CLEAN_ROWS)
    assert {mixed[x] for x in range(0, 80, 8)} == {3} and {
        mixed[x] for x in range(80) if x % 8
    } == {0, 1}
    assert sharded == mixed and len(
        {(row["shard"], row["slot"]) for row in results[-1]}
    ) == len(results[-2])
    assert preserves_other_columns(results[-1])


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(tmp_path, {}, [])
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resumes_from_failed_stage_and_ignores_stale_checkpoints(
    spark, tmp_path, monkeypatch
):
    executed, failing_ids = [], {2}

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            executed.append(doc_id)
            if doc_id in failing_ids:
                raise OSError("made-up outage")
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_drop_stages(*doc_ids):
        executed.clear()
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_drop_stage, doc_ids))
        )
        *_, final_df = corpus_pipeline.run_resumably(
            spark, str(tmp_path), str(tmp_path / "work")
        ).values()
        return sorted(row["doc_id"] for row in collect_records(final_df))

    make_documents_df(spark, CLEAN_ROWS[:5]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(OSError, match="outage"):
        run_drop_stages(1, 2, 3)
    failing_ids.clear()
    assert (run_drop_stages(1, 2, 3), executed) == ([0, 4], [2, 3])
    assert (run_drop_stages(1, 2, 3), executed) == ([0, 4], [])
    assert (run_drop_stages(1, 4, 3), executed) == ([0, 2], [4, 3])


def test_cli_shards_match_non_resumable_run(spark, small_data, tmp_path, capsys):
    def collect_assignments(df):
        return sorted(df.select("shard", "slot", "doc_id").collect())

    corpus_pipeline.main([small_data, str(tmp_path)])
    written = collect_assignments(spark.read.parquet(str(tmp_path / "shards")))
    assert len(written) == json.loads(capsys.readouterr().out)["sharding"] > 0
    assert written == collect_assignments(corpus_pipeline.run(spark, small_data))

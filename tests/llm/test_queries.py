"""Check the corpus queries on a data directory against DuckDB, pure-Python references and held-out labels."""

import base64
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from changemill.llm import queries, queries_sql
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    running,
)
from tests.llm.corpus import reference_words
from tests.llm.plain import (
    reference_close_pairs,
    reference_components,
    reference_fingerprint,
    reference_substring_dedup,
)

QUERIES = (
    queries.simhash_groups,
    queries.boilerplate_removal,
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.balanced_shards,
    queries.source_mix,
    queries.repeated_passages,
    queries.archived_pages,
)


@pytest.fixture(scope="module")
def result_of(spark, small_data):
    with running(spark, small_data, QUERIES) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(small_data):
    return collect_sorted_rows(
        pq.read_table(f"{small_data}/documents.parquet", columns=["doc_id", "text"])
    )


def test_simhash_groups_and_hex_fingerprints_match_reference(result_of, texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    components = reference_components(
        fingerprints.values(), reference_close_pairs(set(fingerprints.values()), 3)
    )
    expected = [
        (
            x,
            f"{fp:016x}",
            min(y for y in fingerprints if fingerprints[y] in components[fp]),
        )
        for x, fp in fingerprints.items()
    ]
    assert_same_rows(
        result_of(queries.simhash_groups).drop_columns("component_size"), expected
    )


def test_boilerplate_removal_matches_sql(result_of, small_data):
    cleaned = result_of(queries.boilerplate_removal)
    assert_matches_sql(cleaned, small_data, queries_sql.TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert any(cleaned["n_dropped"].to_pylist())


def test_text_counts_match_sql(result_of, small_data):
    counts = result_of(queries.quality_verdicts).drop_columns(["kept", "reason"])
    assert_matches_sql(counts, small_data, queries_sql.TEXT_COUNTS_SQL)


def test_contamination_matches_sql(result_of, small_data):
    flagged = result_of(queries.benchmark_contamination)
    assert_matches_sql(flagged, small_data, queries_sql.BENCHMARK_MATCHES_SQL)
    assert any(flagged["contaminated"].to_pylist())


def test_shards_contain_all_documents_and_are_balanced_by_bytes(result_of, texts):
    assignments = result_of(queries.balanced_shards)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_same_rows(assignments.select(["doc_id", "size", "text_crc32"]), expected)
    sizes = assignments.to_pandas().groupby("shard")["size"].sum()
    assert sizes.tolist() == pytest.approx([sizes.mean()] * 16, rel=0.05)


def test_source_mix_meets_targets_within_tolerance(result_of, texts):
    mix_plan = result_of(queries.source_mix)
    assert_same_rows(
        mix_plan.select(["doc_id", "size"]),
        [(doc_id, len(reference_words(text))) for doc_id, text in texts],
    )
    sources = (
        mix_plan.to_pandas()
        .groupby("source")
        .agg({"size": "sum", "taken": "sum", "target": "max"})
    )
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.005)
    assert sources.target.sum() == pytest.approx(sources["size"].sum())


def test_substring_dedup_matches_reference(result_of, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(span_bounds) // 2,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, span_bounds, retained in reference_substring_dedup(texts, 50)
    ]
    assert_same_rows(result_of(queries.repeated_passages), expected)


def test_all_pages_round_trip_through_archives(result_of, small_data):
    pages = collect_sorted_rows(
        pq.read_table(f"{small_data}/pages.parquet", columns=["page_id", "html"])
    )
    payloads = [(page_id, html.encode()) for page_id, html in pages]
    expected = [
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for page_id, data in payloads
    ]
    assert_same_rows(
        result_of(queries.archived_pages).select(
            ["page_id", "payload_bytes", "payload_digest"]
        ),
        expected,
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, large_data):
    labels = pq.read_table(f"{large_data}/labels.parquet").to_pandas()
    held_out = (
        queries.quality_scores(spark, large_data)
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in held_out.doc_id)
    acceptance_rates = held_out.groupby("quality").predicted.mean()
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.05
    assert abs(held_out.score.mean() - held_out.quality.mean()) < 0.02

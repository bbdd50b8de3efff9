"""Test the corpus queries on sample tables against brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clicksieve.llm import queries
from clicksieve.llm.tokenizer_files import read_tokenizer
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_dicts,
    table,
    with_conflicting_columns,
)
from tests.llm.test_licenses import reference_phrase_positions, tokenize_words
from tests.llm.test_secret_scan import reference_pattern_spans
from tests.llm.test_simhash import (
    close_pairs,
    reference_connected_components,
    reference_fingerprint,
)
from tests.llm.test_warc import PAGES_SCHEMA


def read_parquet_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_rows(sample_dir, "documents")
    }


def test_predicts_held_out_languages(spark, sample_dir):
    actual = collect_by_key(queries.document_languages(spark, sample_dir))
    docs = read_parquet_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert len(actual) == len(docs)
    assert {doc_id for doc_id in actual if actual[doc_id]["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        > 0.95
    )


def test_predicts_held_out_quality_labels(spark, sample_dir, tmp_path, texts):
    labels = read_parquet_rows(sample_dir, "labels")
    pq.write_table(pa.Table.from_pylist(labels[::2]), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(sample_dir, "documents.parquet").resolve()
    )
    actual = collect_by_key(queries.document_quality(spark, str(tmp_path)))
    assert actual.keys() == texts.keys()
    assert (
        np.mean(
            [actual[row["doc_id"]]["keep"] == row["quality"] for row in labels[1::2]]
        )
        > 0.95
    )


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir, texts):
    actual = collect_by_key(queries.benchmark_contamination(spark, sample_dir))
    benchmark = read_parquet_rows(sample_dir, "benchmark")
    items = {
        row["item_id"]: b" ".join(tokenize_words(row["text"])) for row in benchmark
    }
    for doc_id, text in texts.items():
        words = b" ".join(tokenize_words(text))
        assert actual[doc_id]["item_ids"] == sorted(
            item_id for item_id in items if items[item_id] in words
        )
    assert any(row["contaminated"] for row in actual.values())


def test_archived_pages_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("pages", pq.read_table(Path(sample_dir, "pages.parquet")))
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


def test_secret_findings(spark, sample_dir, texts):
    actual = collect_by_key(queries.secret_findings(spark, sample_dir))
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in reference_pattern_spans(text)]
        assert actual[doc_id]["base_sha256"] == sha256(",".join(spans))
        assert set(spans) <= set(actual[doc_id]["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert actual[doc_id][f"n_{kind}"] == sum(
                span.startswith(kind) for span in spans
            )


def test_token_digests(spark, sample_dir, texts):
    actual = collect_by_key(queries.token_digests(spark, sample_dir))
    reference = Tokenizer.from_str(read_tokenizer(queries.CORPUS_TOKENIZER))
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        digests = map(sha256, [" ".join(map(str, ids)), reference.decode(ids, False)])
        assert list(actual[doc_id].values()) == [doc_id, len(ids), *digests]


def test_near_duplicate_groups(spark, sample_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_connected_components(fingerprints, close_pairs(fingerprints))
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts
    )


def test_license_findings(spark, sample_dir, texts):
    actual = collect_by_key(queries.license_findings(spark, sample_dir))
    for doc_id, text in texts.items():
        matches = dict(reference_phrase_positions(text))
        labels = sorted(set(matches.values()))
        *base_fields, all_labels, score = actual[doc_id].values()
        position_range = min(matches, default=None), max(matches, default=None)
        assert base_fields == [
            doc_id,
            len(tokenize_words(text)),
            len(matches),
            *position_range,
            ",".join(labels),
        ]
        assert set(labels) <= set(all_labels.split(",")) and (score > 0) == bool(
            all_labels
        )


def test_nearest_embeddings_have_exact_scores_and_high_recall(spark, sample_dir):
    embeddings = read_parquet_rows(sample_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in embeddings}
    actual = collect_dicts(queries.nearest_embeddings(spark, sample_dir))
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id}, key=lambda k: -vectors[k] @ vectors[query_id]
        )[:20]
    }
    assert len(actual) == len(ground_truth)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in ground_truth for row in actual])
        >= 0.9
    )
    exact_scores = [vectors[row["query_id"]] @ vectors[row["vec_id"]] for row in actual]
    assert [row["score"] for row in actual] == pytest.approx(exact_scores, abs=1e-14)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write edge-case tables with an all-null row and columns that collide with output names."""
    data_dir = tmp_path_factory.mktemp("odd")
    indexed_texts = [*enumerate(EDGE_CASE_TEXTS), (None, None)]
    tables = {
        "documents": (
            [(n, text, text and "aa", None, None) for n, text in indexed_texts],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(n, n and n % 2) for n, _ in indexed_texts],
            "doc_id long, quality int",
        ),
        "benchmark": (indexed_texts, "item_id long, text string"),
        "pages": ([(n, text, text) for n, text in indexed_texts], PAGES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        conflicting_df = with_conflicting_columns(
            table(spark, rows, schema), "score", "labels", "spans", "held_out"
        )
        conflicting_df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_quality,
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.secret_findings,
        queries.token_digests,
        queries.near_duplicate_groups,
        queries.license_findings,
    ],
)
def test_returns_one_result_per_edge_case_row(spark, odd_dir, query):
    ids = [row[0] for row in query(spark, odd_dir).collect()]
    assert sorted(ids, key=str) == [*range(len(EDGE_CASE_TEXTS)), None]

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clicksieve.llm import hamming_trie, simhash
from clicksieve.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from clicksieve.session import default_conf
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        new_root, old_root = sorted((roots[a], roots[b]))
        if new_root != old_root:
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


def close_pairs(fingerprints: dict[int, int], budget: int = 3) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= budget
    ]


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


@pytest.mark.parametrize("budget", [0, 1, 3, 8])
def test_trie_join_finds_each_close_pair_once_per_trie(monkeypatch, budget):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 50)
    fingerprints = make_clustered_fingerprints(budget, 300)
    tries = hamming_trie.Tries(
        np.array(fingerprints * 2, np.uint64), np.array([0, len(fingerprints)])
    )
    actual = [
        tuple(sorted(pair))
        for pairs in tries.close_pairs(budget)
        for pair in zip(*pairs)
    ]
    expected = close_pairs(dict(enumerate(fingerprints)), budget)
    assert sorted(actual) == expected + [
        (a + len(fingerprints), b + len(fingerprints)) for a, b in expected
    ]


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(), SimHashSettings(subtree_size=40), SimHashSettings(3, 5, 4)],
)
def test_trie_partitioning_preserves_connected_components(spark, monkeypatch, settings):
    monkeypatch.setattr(simhash, "_FINGERPRINTS_AT_ONCE", 60)
    fingerprints = dict(enumerate(make_clustered_fingerprints(1, 250)))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = table(spark, signed_rows, "node long, fingerprint long")
    with default_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        edges = simhash.link_fingerprints(nodes_df, settings).collect()
    expected = reference_connected_components(
        fingerprints, close_pairs(fingerprints, settings.max_distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    nodes_df = spark.range(2048).selectExpr("id AS node", "id AS fingerprint")
    assert simhash.link_fingerprints(nodes_df).count() < 4 * 2048


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    original = generate_text("original", 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{original} {generate_text(n, n)}" for n in range(0, 40, 2)),
        original.upper().replace(" ", "\t\n"),
        *(generate_text(n, 50) for n in range(10)),
        original + f" {generate_text('long', 1000, 'cc')}" * 300,
    ]
    rows = [*enumerate(texts), (4, texts[4]), *[(None, original)] * 2]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "fingerprint", "row"
    )
    groups_df = group_near_duplicates(docs_df)

    fingerprints = {n: reference_fingerprint(text) for n, text in enumerate(texts)}
    roots = reference_connected_components(fingerprints, close_pairs(fingerprints))
    assert any(fingerprints[node] != fingerprints[root] for node, root in roots.items())
    expected = [
        (n, fingerprints.get(n, fingerprints[len(EDGE_CASE_TEXTS)]), roots.get(n))
        for n, _ in rows
    ]
    actual = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in groups_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [row["doc_id"] for row in collect_dicts(deduplicated_df)]
    assert sorted(ids, key=str) == sorted([*set(roots.values()), None, None], key=str)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    groups_df = group_near_duplicates(empty_df)
    assert (
        collect_dicts(groups_df)
        == collect_dicts(drop_near_duplicates(empty_df, groups_df))
        == []
    )

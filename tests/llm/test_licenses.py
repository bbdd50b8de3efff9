from __future__ import annotations

import random
import re

import pytest

from clicksieve.llm.license_templates import NOTICES, PHRASES
from clicksieve.llm.licenses import scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_dicts,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

BSD = next(template for template in NOTICES if template.label == "bsd")


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = tokenize_words(text)
    phrases = [(tokenize_words(text), label) for label, text in PHRASES]
    return [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def test_finds_all_phrase_occurrences_in_full_text(spark):
    rng = random.Random(5)
    fragments = [
        "cc",
        "CC-BY",
        "by",
        "byé",
        "All rights",
        "reserved.",
        "general_public",
        "LICENSE",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=30)) for _ in range(40)),
        "cc by " * 500,
        "all rıghts reserved, all rİghts reserved, cc\xa0by",
        f"{generate_text(1, 1000)} " * 200 + "cc by",
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "All rights reserved")]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "words", "at", "hash"
    )
    scanned = collect_dicts(scan_licenses(docs_df))
    assert len(scanned) == len(texts) + 1
    for row in scanned:
        text = dict(rows)[row["doc_id"]]
        assert row["n_words"] == len(tokenize_words(text))
        assert [
            (n["start"], n["label"]) for n in row["notices"]
        ] == reference_phrase_positions(text)


def test_notice_matching_tolerates_minor_edits_and_rejects_major_edits(spark):
    words = BSD.text.split()
    assert len(words) == 21
    cases = [
        (words, [(2, 23, 1)]),
        (words * 2, [(2, 23, 1), (23, 44, 1)]),
        (
            [*words[:7], "one", *words[7:14], "two", "more", *words[14:]],
            [(2, 26, 21 / 24)],
        ),
        (words[:10] + words[12:], [(2, 21, 19 / 21)]),
        ([*words[:10], "changed", *words[11:]], [(2, 23, 20 / 21)]),
        (words[:12], []),
        (words[10:] + words[:10], []),
        (words[:10] + ["filler"] * 30 + words[10:], []),
    ]
    docs_df = make_documents(
        spark, [f"It says: {' '.join(tokens)} etc." for tokens, _ in cases]
    )
    scanned = collect_by_key(scan_licenses(docs_df, [BSD]))
    for doc_id, (_, expected_spans) in enumerate(cases):
        actual = [
            (n["start"], n["end"], n["score"]) for n in scanned[doc_id]["notices"]
        ]
        assert actual == list(map(pytest.approx, expected_spans))


def test_each_template_matches_only_its_own_license_version(spark):
    scanned = collect_by_key(
        scan_licenses(make_documents(spark, [text for _, text in NOTICES]), NOTICES)
    )
    for doc_id, template in enumerate(NOTICES):
        actual = [(n["label"], n["score"]) for n in scanned[doc_id]["notices"]]
        assert actual == [(template.label, 1)]


def test_empty_tables_and_no_templates(spark):
    assert collect_dicts(scan_licenses(make_documents(spark, []))) == []
    (row,) = collect_dicts(scan_licenses(make_documents(spark, ["cc by"]), []))
    assert row == {"doc_id": 0, "n_words": 2, "notices": []}

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from clicksieve.llm.decontamination import (
    LeakSearchSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)
from clicksieve.llm.wand import BlockMaxIndex
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_dicts,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"

# These benchmark items are synthetic.
QUESTION = generate_text("question", 24)
ANSWER = generate_text("answer", 8)
LONG_QUESTION = generate_text("long", 300)
BENCHMARK = [
    *[(1, QUESTION, ANSWER)] * 2,
    (2, LONG_QUESTION, "yes"),
    (3, "Which river is the longest in Examplia?", None),
    (4, "架空の国で一番長い川は何ですか", "青い川です"),
    (5, None, " ?! "),
]


@pytest.mark.parametrize("block_size", [1, 3, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10**6])
def test_wand_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_mask = rng.random((60, 90)) < 1.5 / np.arange(1, 61)[:, None]
    term_mask[np.arange(60), rng.integers(0, 90, 60)] = True
    weights = term_mask * rng.integers(1, 100, term_mask.shape)
    query_mask = rng.random((200, 60)) < rng.random((200, 1))

    index = BlockMaxIndex(*np.nonzero(term_mask), weights[term_mask], block_size)
    queries, terms = (np.tile(indices, 2) for indices in np.nonzero(query_mask))
    actual = [
        hit for hits in index.search(queries, terms, threshold) for hit in zip(*hits)
    ]
    scores = query_mask @ weights
    assert sorted(actual) == [
        (q, e, scores[q, e]) for q, e in np.argwhere(scores >= threshold)
    ]


@pytest.mark.parametrize("shard_words", [130, 10**6])
def test_detects_leaks_at_any_offset_and_keeps_clean_documents(spark, shard_words):
    item = f"{QUESTION} {ANSWER}"
    words = f"{QUESTION} {ANSWER}".split()
    cases = [
        *(
            (f"{generate_text(n, n)} {item} {generate_text(-n, 70)}", [1])
            for n in range(0, 70, 3)
        ),
        (item.upper().replace(" ", ",\xa0“"), [1]),
        (
            " ".join("edited" if n % 9 == 4 else word for n, word in enumerate(words)),
            [1],
        ),
        (QUESTION, [1]),
        (f"{generate_text('pad', 1000, 'bb')} " * 200 + item, [1]),
        (f"{LONG_QUESTION}? Yes. {item}", [1, 2]),
        ("So, which river is the longest in Examplia", [3]),
        ("質問：架空の国で一番長い川は何ですか。青い川です。", [4]),
        (" ".join(sorted(words)), []),
        (ANSWER, []),
        *((text, []) for text in [*EDGE_CASE_TEXTS, generate_text("clean", 3000)]),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [text for text, _ in cases]), "item_id", "_id"
    )
    items_df = with_conflicting_columns(
        table(spark, BENCHMARK, ITEMS_SCHEMA), "item", "words"
    )
    leaks_df = find_leaks(
        docs_df, items_df, LeakSearchSettings(shard_words=shard_words)
    )

    flags = collect_by_key(flag_contaminated(docs_df, leaks_df))
    assert [flags[n]["item_ids"] for n in range(len(cases))] == [
        ids for _, ids in cases
    ]
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in flags.values())
    assert flags[0]["bm25_score"] == 1
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_by_key(clean_df)) == [
        n for n, (_, ids) in enumerate(cases) if not ids
    ]


def test_normalizes_bm25_scores_and_filters_null_or_duplicate_ids_as_groups(spark):
    entries = [["a", "a", "b", "c", "d", "e", "f", "g"], ["a", "b", "x"]]
    items_df = table(
        spark,
        [(n, " ".join(words), None) for n, words in enumerate(entries)],
        ITEMS_SCHEMA,
    )
    rows = [(None, "a a b c d e f"), (None, "clean"), (7, "clean"), (7, "clean")]
    docs_df = table(spark, rows, "doc_id long, text string")
    leaks_df = find_leaks(docs_df, items_df)

    def bm25_weight(term: str, term_freq: int) -> float:
        doc_freq = sum(term in words for words in entries)
        return (
            math.log(1 + (2.5 - doc_freq) / (doc_freq + 0.5))
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * 8 / 5.5))
        )

    total = sum(bm25_weight(*pair) for pair in Counter(entries[0]).items())
    (leak,) = collect_dicts(leaks_df)
    assert leak["bm25_score"] == pytest.approx(
        1 - bm25_weight("g", 1) / total, abs=1e-5
    )
    assert (leak["question_overlap"], leak["answer_overlap"]) == (7 / 8, None)
    assert [
        row["doc_id"] for row in collect_dicts(drop_contaminated(docs_df, leaks_df))
    ] == [7, 7]


def test_splits_item_text_into_question_and_answer(spark):
    cases = [
        ("Who? Why?", " Nobody."),
        ("2 + 2\nAnswer:", " 4"),
        ("one two three", " four?"),
    ]
    texts = [*map("".join, cases), None]
    items = collect_dicts(
        split_items(table(spark, enumerate(texts), "item_id long, text string"))
    )
    assert [(item["question"], item["answer"]) for item in items] == [*cases, ("", "")]


def test_empty_tables(spark):
    docs_df = make_documents(spark, [QUESTION])
    empty_df = make_documents(spark, [])
    flags_df = flag_contaminated(
        docs_df, find_leaks(docs_df, table(spark, [], ITEMS_SCHEMA))
    )
    assert not collect_by_key(flags_df)[0]["contaminated"]
    assert (
        collect_dicts(find_leaks(empty_df, table(spark, BENCHMARK, ITEMS_SCHEMA))) == []
    )

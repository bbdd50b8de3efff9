from __future__ import annotations

import json
import random
from itertools import count, islice, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicksieve.llm import bpe
from clicksieve.llm.tokenizer_files import read_tokenizer
from clicksieve.llm.transducer import Transducer, compute_lookahead
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\xa0\u2003\u3000\x1c'sdΣİß1²e\u0301",
    "ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    tokenizer_json = read_tokenizer(request.param)
    return bpe.Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def merge_whole_word(word: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        while (left, right) in pairwise(word):
            pos = list(pairwise(word)).index((left, right))
            word = [*word[:pos], merged, *word[pos + 2 :]]
    return word


def test_lookahead_covers_backward_merge_chain():
    chain = [(n, n + 1, 10 + n) for n in reversed(range(9))]
    assert (
        merge_whole_word([*range(9)], chain)[0]
        != merge_whole_word([*range(10)], chain)[0]
    )
    assert compute_lookahead(chain) == 9
    assert compute_lookahead(chain[::-1]) == 1
    with pytest.raises(ValueError):
        compute_lookahead([(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("seed", range(25))
def test_smallest_window_matches_whole_word_encoding(seed):
    rng, pairs = random.Random(seed), {}
    for _ in range(seed):
        pairs.setdefault(tuple(rng.choices(range(2 + len(pairs)), k=2)), 2 + len(pairs))
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    words = [rng.choices([0, 0, 1], k=rng.randrange(150)) for _ in range(20)]
    transducer = Transducer(merges, 2 + len(merges), step=1)
    tokens, counts = transducer.run(
        np.array(sum(words, [])), np.array(list(map(len, words)))
    )
    expected = [merge_whole_word(word, merges) for word in words]
    assert (tokens.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert [list(transducer.stream(word)) for word in words] == expected


def test_stream_buffers_at_most_one_window_of_unbounded_input():
    transducer = Transducer([(0, 1, 2), (2, 2, 3)], 4, step=8)
    read_counter = count()
    tokens = transducer.stream(position % 2 for position in read_counter)
    assert list(islice(tokens, 1000)) == [3] * 1000
    assert next(read_counter) <= 4 * 1000 + transducer.window


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_batch_and_stream_encoding_match_reference(both, texts):
    vocabulary, reference = both
    encoder = bpe.Encoder(vocabulary)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    expected_stream = reference.encode("".join(texts), add_special_tokens=False).ids
    assert list(encoder.encode_stream(texts)) == expected_stream


def test_short_whitespace_runs_match_reference(both):
    vocabulary, reference = both
    affixes = ["", "a", "é", ".", "<|endoftext|>"]
    spaces = ["", *" \n\t\x85\xa0\u1680\u2003\u3000"]
    texts = list(map("".join, product(affixes, spaces, spaces, spaces, affixes)))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 520) | st.integers(49_400, 50_300)))
def test_incremental_decoding_matches_reference(both, ids):
    vocabulary, reference = both
    decoder = bpe.Decoder(vocabulary)
    text = "".join(decoder.feed([token]) for token in ids) + decoder.finish()
    assert text == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("cache_bytes", [0, 2000, 1 << 20])
def test_encoding_is_independent_of_cache_state(both, monkeypatch, cache_bytes):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", cache_bytes)
    vocabulary, reference = both
    encoder = bpe.Encoder(vocabulary)
    for seed, lang in [(1, "aa"), (1, "aa"), (2, "cc"), (3, "aa"), (2, "cc")]:
        text = generate_text(seed, 500, lang)
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_encodes_and_decodes_edge_case_and_long_texts(spark, both, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1000)
    vocabulary, reference = both
    long_word = generate_text(2, 5000, "bb").replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        long_word,
        f"{generate_text(1, 1000)}\n" * 160,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    rows = collect_dicts(docs_df.withColumn("decoded", bpe.decode("ids", vocabulary)))
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == reference.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == reference.decode(row["ids"], skip_special_tokens=False)
        assert reference.decoder is None or row["decoded"] == (text or "")


def test_null_ids_and_empty_tables(spark, both):
    vocabulary, _ = both
    ids_df = table(spark, [[None], [[]], [[None, -1, 0]]], "ids array<int>")
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == ["", "", "!"]
    assert (
        make_documents(spark, []).select(bpe.encode("text", vocabulary)).collect() == []
    )


@pytest.mark.parametrize(
    ("part", "option"),
    [("model", "ignore_merges"), ("pre_tokenizer", "add_prefix_space")],
)
def test_rejects_unsupported_tokenizer_options(part, option):
    spec = json.loads(read_tokenizer("byte_bpe_50k.json"))
    spec[part][option] = True
    with pytest.raises(ValueError, match="not supported"):
        bpe.Vocabulary(json.dumps(spec))

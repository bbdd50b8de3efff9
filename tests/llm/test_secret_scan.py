"""All credentials in these tests are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm.secret_scan import (
    Scanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

KEY = "q7Zp2LxV9mK4tR8wB3nY6cH1jD5sF0gA"


def reference_pattern_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) > 11
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) > 17
        ),
        *(("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 15),
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_implementation():
    rng, scanner = random.Random(3), Scanner()
    parts = (
        """token ToKen to\u212aen API_KEY = = : " ' AKIA 0f3a9c71 ZZ99Z 👍""".split()
    )
    texts = ["".join(rng.choices([*parts, " ", KEY], k=12)) for _ in range(4000)]
    candidates = dict(scanner.suspects(pa.array(texts)))
    for index, text in enumerate(texts):
        spans = scanner.spans(text)
        assert [
            span for span in spans if "entropy" not in span.kind
        ] == reference_pattern_spans(text)
        assert not spans or index in candidates
    assert (
        len({span[0] for text in texts for span in reference_pattern_spans(text)}) == 3
    )


@settings(deadline=None, database=None)
@given(st.text("abcd01", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window):
    window_counts = (
        Counter(text[i : i + window]) for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in c.values())
        for c in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("candidate", "kinds"),
    [
        (KEY, ["entropy_base64"]),
        ("9F3A7C15E2B84D60F1A9C3E7B5D20846", ["entropy_hex"]),
        ("MZXW6YTB5I2KQ7MZXW6YTB5I2KQ7", ["entropy_base32"]),
        ("3f2b8c1e-7a4d-4e9b-a6c5-d0f18e27b394", []),
        ("org/wiki/Quick_brown-fox/jumps_2024", []),
        ("quickBrownFoxJumpsOverTheLazyDog", []),
        (f"sha384-{KEY}", []),
        (f"{KEY}EXAMPLE", []),
        ("AB" * 40, []),
        ("9182736450918273645091827364", ["hex"]),
    ],
)
def test_thresholds_are_per_charset_and_allowlist_applies_only_to_entropy(
    candidate, kinds
):
    assert Scanner().spans(f"👍 {candidate}.") == [
        (kind, 2, 2 + len(candidate)) for kind in kinds
    ]


def test_reports_only_high_entropy_span_of_long_candidate():
    ((_, start, end),) = Scanner().spans("z" * 500 + KEY + "z" * 500)
    assert 490 <= start <= 500 and 532 <= end <= 542
    assert Scanner(allowed=[]).spans(f"sha384-{KEY}")


def test_scans_and_redacts_full_text(spark):
    filler = f"{generate_text(1, 1000, 'bb')} " * 300
    secret = 'token = "9f3a7c15e2b84d60f1a9c3e7b5d20846"'
    texts = [*EDGE_CASE_TEXTS, f"{filler}{KEY}", *[f"é {secret} {KEY}"] * 2]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "secrets")

    actual = [
        [tuple(s.values()) for s in row["secrets"]]
        for row in collect_dicts(find_secrets(docs_df))
    ]
    mixed_spans = [
        ("assign", 2, 43),
        ("hex", 11, 43),
        ("entropy_hex", 11, 43),
        ("entropy_base64", 45, 77),
    ]
    trailing_spans = [("entropy_base64", len(filler), len(filler) + 32)]
    assert actual == [
        *[[]] * len(EDGE_CASE_TEXTS),
        trailing_spans,
        mixed_spans,
        mixed_spans,
    ]

    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        *EDGE_CASE_TEXTS,
        f"{filler}[REDACTED]",
        *['é [REDACTED]" [REDACTED]'] * 2,
    ]
    assert [row["text"] for row in collect_dicts(redacted_df)] == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(find_secrets(redact_secrets(make_documents(spark, [])))) == []

"""Detect and redact credentials in text using regex patterns and entropy.

Three patterns match common credential formats. In addition, every long run of characters from a
key encoding alphabet is a candidate. Spans where the sliding-window Shannon entropy reaches that
alphabet's threshold are reported, unless the candidate matches the allowlist.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.blocks import block_udf, sanitize_text


class Span(NamedTuple):
    """A finding, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose matches are secrets if their `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet (the contents of a regex `[...]`), its window size and entropy threshold."""

    kind: str
    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", min_length=16),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.0),
    CharacterClass("entropy_base32", "A-Z2-7", window=24, min_bits=3.7),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", window=24, min_bits=4.0),
)

# Known high-entropy false positives. Each pattern is searched for in the whole candidate.
ALLOWLIST = (
    # UUIDs and plain numbers.
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9]+$",
    # Words, paths, slugs and camelCase identifiers.
    r"^[/_+-]*+(([A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+([/_+-]++|$))++$",
    r"^[a-z]*+([A-Z][a-z]{2,}+)++[0-9]*+$",
    # Subresource Integrity hashes of scripts and packages.
    r"^sha(1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|x{8}|abcdefgh|01234567",
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window of `text`, in O(1) per step.

    With counts c, entropy is log2(window) - sum(c * log2(c)) / window. A step updates two counts.
    """
    entropy_terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for position, new_char in enumerate(text):
        if position >= window:
            old_char = text[position - window]
            counts[old_char] -= 1
            total += (
                entropy_terms[counts[old_char]] - entropy_terms[counts[old_char] + 1]
            )
        counts[new_char] += 1
        total += entropy_terms[counts[new_char]] - entropy_terms[counts[new_char] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window


class Scanner:
    """A secret scanner with regex and entropy rules. The allowlist only applies to entropy rules.

    Patterns and character classes must use regex syntax supported by both Python and RE2.
    """

    def __init__(
        self,
        shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
        char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allowed: Sequence[str] = ALLOWLIST,
    ) -> None:
        run_patterns = [
            f"[{rule.characters}]{{{rule.window},}}" for rule in char_classes
        ]
        alphabet = "".join(rule.characters for rule in char_classes)
        min_window = min(rule.window for rule in char_classes)
        self._shapes = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in shapes]
        self._classes = list(zip(char_classes, map(re.compile, run_patterns)))
        self._candidate = re.compile(f"[{alphabet}]{{{min_window},}}")
        self._allowed = list(map(re.compile, allowed))
        self._worth_a_look = "|".join(
            [*(rule.pattern for rule in shapes), *run_patterns]
        )

    def spans(self, text: str) -> list[Span]:
        """Return all findings sorted by start, then by rule order. Different kinds may overlap."""
        findings = [
            Span(regex_rule.kind, *match.span())
            for regex_rule, pattern in self._shapes
            for match in pattern.finditer(text)
            if len(match[regex_rule.group]) >= regex_rule.min_length
        ]
        for candidate in self._candidate.finditer(text):
            if not any(pattern.search(candidate[0]) for pattern in self._allowed):
                for entropy_rule, pattern in self._classes:
                    for run in pattern.finditer(text, *candidate.span()):
                        findings.extend(_find_high_entropy_spans(run, entropy_rule))
        return sorted(findings, key=lambda span: span.start)

    def redact(self, text: str, replacement: str) -> str:
        """Replace each finding in `text` with `replacement`, merging overlapping findings."""
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def suspects(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Prefilter `texts`, yielding (index, text) for those that could match any rule."""
        matches = pc.match_substring_regex(texts, self._worth_a_look)
        for index in np.flatnonzero(matches.to_numpy(zero_copy_only=False)):
            yield index, texts[index].as_py()


def _find_high_entropy_spans(
    run: re.Match[str], rule: CharacterClass
) -> Iterator[Span]:
    """Yield the windows of `run` that reach the entropy threshold, merging overlapping ones."""
    start = end = -1
    for position, entropy in enumerate(
        window_entropies(run[0], rule.window), run.start()
    ):
        # Allow for floating-point error so a window exactly at the threshold is included.
        if entropy >= rule.min_bits - 1e-9:
            if position > end:
                if end >= 0:
                    yield Span(rule.kind, start, end)
                start = position
            end = position + rule.window
    if end >= 0:
        yield Span(rule.kind, start, end)


def find_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), text_col: str = "text"
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding in the text.

    A regex finding spans the full match. Null or empty text has no findings. Requires no
    shuffle.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan(texts: pa.Array) -> pa.Array:
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for index, text in scanner.suspects(texts):
            findings[index] = list(map(tuple, scanner.spans(text)))
        return pa.array(findings, pa.list_(span_type))

    scan_udf = block_udf(scan, "array<struct<kind: string, start: long, end: long>>")
    return docs.withColumn("secrets", scan_udf(sanitize_text(text_col)))


def redact_secrets(
    docs: DataFrame,
    scanner: Scanner = Scanner(),
    replacement: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Redact secrets in `text_col`. Null texts and texts without findings are left unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts: list[str | None] = [None] * len(texts)
        for index, text in scanner.suspects(texts):
            redacted_texts[index] = scanner.redact(text, replacement)
        return pa.array(redacted_texts, pa.string())

    redacted_col = block_udf(redact, "string")(sanitize_text(text_col))
    return docs.withColumn(text_col, F.coalesce(redacted_col, text_col))

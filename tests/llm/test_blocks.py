from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicksieve.llm import blocks


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é\n\x85")), st.sampled_from([pa.string(), pa.large_string()])
)
def test_split_words_respects_row_boundaries(texts, arrow_type):
    sliced = pa.array(["before", *texts, "after"], arrow_type).slice(1, len(texts))
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert blocks.split_words(sliced, blocks.NOT_SPACE).to_pylist() == expected


def test_only_single_row_blocks_exceed_block_size(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 4)
    actual = blocks.iter_blocks(pa.array(["ab", "", "cd", "too long", "", "e"]))
    assert [block.to_pylist() for block in actual] == [
        ["ab", "", "cd"],
        ["too long"],
        ["", "e"],
    ]


def test_sanitize_text_handles_null_and_invalid_utf8(spark):
    # The second row is deliberately invalid UTF-8.
    df = spark.range(2).select(
        F.expr("if(id = 0, NULL, string(x'61FF'))").alias("text")
    )
    assert [row[0] for row in df.select(blocks.sanitize_text("text")).collect()] == [
        "",
        "a\ufffd",
    ]

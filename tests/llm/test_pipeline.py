from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clicksieve.llm.queries import CORPUS_TOKENIZER
from clicksieve.llm.tokenizer_files import read_tokenizer
from clicksieve.session import materialize
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    collect_dicts,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

# The benchmark item, password and spam are synthetic.
ITEM = generate_text("item", 30)
CLEAN = {n: generate_text(n, 60 + 9 * n) for n in range(60)}
SPAM = {n: generate_text(n, n - 40).replace(" ", "$$$ ") for n in range(100, 130)}
PLANTED = {
    200: CLEAN[7],
    201: f"{CLEAN[59]} ",
    202: f"{generate_text('host', 80)} {ITEM}",
    203: f"{generate_text('leak', 300)} password=not-a-real-password",
    204: None,
    205: "",
    None: generate_text("no id", 90),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    doc_rows = [*(CLEAN | SPAM | PLANTED).items(), (3, CLEAN[3])]
    label_rows = [
        *((n, 1) for n in range(0, 60, 2)),
        *((n, 0) for n in range(100, 130, 2)),
    ]
    tables = {
        "documents": table(
            spark, [(*row, None, None, None) for row in doc_rows], DOCUMENTS_SCHEMA
        ),
        "labels": table(spark, label_rows, "doc_id long, quality int"),
        "benchmark": table(
            spark, [(0, ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "keep", "token_ids"
    )
    expected_ids = [row["doc_id"] for row in collect_dicts(docs_df)]
    dropped_by_stage = [[*SPAM, 204, 205], [3, 200, 201], [202], []]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        output_df = materialize(stage(spark, docs_df, corpus_dir), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted(
            (row["doc_id"] for row in collect_dicts(output_df)), key=str
        ) == sorted(expected_ids, key=str)
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
    assert all(row["n_chars"] == len(row["text"]) for row in collect_dicts(docs_df))


def test_pipeline_tokenizes_clean_and_redacted_texts(spark, corpus_dir):
    reference = Tokenizer.from_str(read_tokenizer(CORPUS_TOKENIZER))
    texts = CLEAN | {
        203: f"{generate_text('leak', 300)} [REDACTED]",
        None: PLANTED[None],
    }
    rows = collect_dicts(corpus_pipeline.run(spark, corpus_dir))
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (expected, len(expected))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert (
        collect_dicts(
            materialize(stage(spark, make_documents(spark, []), corpus_dir), name)
        )
        == []
    )

"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the folder with `documents`, `labels` and
`benchmark`. All stages except the last preserve their input columns, including any extra ones.
Every stage returns empty output for empty input and processes full texts of any length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import bpe, decontamination, quality, secret_scan, simhash
from clicksieve.llm.queries import CORPUS_TOKENIZER
from clicksieve.llm.tables import read_corpus_table
from clicksieve.llm.tokenizer_files import read_tokenizer
from clicksieve.session import build_session, materialize, write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a classifier co-trained on these documents.

    Documents with a probability of 0.5 are kept, so without labels only null or blank texts drop.
    """
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Rows with a null ID are kept.

    Null and blank texts count as duplicates of each other, as do repeated rows.
    """
    return simhash.drop_near_duplicates(docs, simhash.group_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each ID whose text contains a benchmark item. Null texts never match."""
    items = decontamination.split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, items)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, keeping every row. Null texts remain null."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`. A null text has no tokens.

    `decoded_sha256` is the digest of the text decoded from the token IDs, which lets consumers
    verify that they use the same vocabulary.
    """
    vocabulary = bpe.Vocabulary(read_tokenizer(CORPUS_TOKENIZER))
    tokenized = bpe.round_trip("text", vocabulary)
    return docs.select(
        "doc_id",
        "lang",
        "source",
        tokenized["ids"].alias("token_ids"),
        F.size(tokenized["ids"]).cast("long").alias("n_tokens"),
        F.sha2(tokenized["decoded"], 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    write_parquet(run(build_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()

"""Run the corpus operators with production settings on a directory of standard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import bpe, decontamination, quality, secret_scan
from clicksieve.llm.language_id import identify_languages, train_language_model
from clicksieve.llm.license_templates import NOTICES, PHRASES
from clicksieve.llm.licenses import scan_licenses
from clicksieve.llm.neighbours import find_nearest_neighbours
from clicksieve.llm.simhash import group_near_duplicates
from clicksieve.llm.tables import read_corpus_table
from clicksieve.llm.tokenizer_files import read_tokenizer
from clicksieve.llm.warc import Archive
from clicksieve.session import scratch_folder

CORPUS_TOKENIZER = "word_bpe_49k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document.

    A fifth of the ids, plus rows with a null id, are `held_out` of training for evaluation.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % 5 == 0
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on `labels` and return each document's scores and `keep` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, model).select(
        "doc_id", "keep", "quality_score", "content_score", "metadata_score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain `benchmark` items and list the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    items = decontamination.split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, items)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all `pages` to a WARC archive, read them back and return each record's metadata."""
    archive = Archive(spark, scratch_folder(spark, "warc").path)
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    return archive.read_pages(archive.index()).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, strlen(payload) AS payload_bytes, max(page_id) OVER (PARTITION BY payload) AS latest,
        payload_bytes >= 1000 AND page_id < latest AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, latest, NULL) AS refers_to
FROM ranked
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end` lists, without exposing their values.

    The counts and `base_sha256` cover the three regex patterns; `spans` adds the entropy findings.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary(read_tokenizer(CORPUS_TOKENIZER, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    round_trip_col = bpe.round_trip("text", vocabulary).alias("coded")
    return docs.select("doc_id", round_trip_col).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.expr(
            "sha2(array_join(cast(coded.ids AS array<string>), ' '), 256) AS ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and its highest notice `score` (0 if none).

    `n_base`, `first_word`, `last_word` and `base_labels` cover the three generic phrases.
    `labels` also includes the specific licences.
    """

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    scanned_df = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), PHRASES + NOTICES
    )
    phrase_matches = F.filter(
        "notices", lambda notice: notice["template"] < len(PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each `embeddings` id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)

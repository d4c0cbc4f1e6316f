"""Queries that run each operator on the full tables of a corpus directory. Large outputs are returned as hashes."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from wickline import runtime
from wickline.llm import (
    language,
    likelihood,
    line_cleaning,
    personal_data,
    pii_patterns,
    toxicity,
)
from wickline.llm.byte_bpe import ByteBpe
from wickline.llm.decontamination import measure_contamination
from wickline.llm.minhash import SimilarityConfig
from wickline.llm.near_duplicates import find_duplicate_groups
from wickline.llm.page_differencing import extract_text
from wickline.llm.positional_index import PositionalIndex
from wickline.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from wickline.llm.url_filter import Rule, classify_pages
from wickline.llm.urls import extract_path

SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# URL keywords that label a page as bad without manual review.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference implementation from `sql/`, used to validate its result independently."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC32 of its ID. Null IDs are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_text(PAGES.read(spark, data_dir))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_neighbours",
        "n_shared_lines",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    index = PositionalIndex.build(DOCUMENTS.read(spark, data_dir))
    return measure_contamination(index, BENCHMARK.read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = held_out(4, 2)
    return language.identify_language(
        docs, language.fit(docs.where(~is_held_out))
    ).select("doc_id", is_held_out, "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the tokens and decoded bytes."""
    return token_digests(ByteBpe(), DOCUMENTS.read(spark, data_dir)).drop("token_ids")


def token_digests(tokenizer: ByteBpe, docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, token count, and SHA-256 hashes of the IDs and decoded bytes."""
    return tokenizer.round_trip(docs).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    scored = toxicity.score(
        DOCUMENTS.read(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    prediction = (col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out(5, 0),
        col("toxicity").alias("score"),
        prediction,
        "n_flagged",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out 20% for evaluation."""
    return toxicity.fit(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).where(~held_out(5, 0)),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document, with counts and a digest of the part that patterns find."""
    docs = DOCUMENTS.read(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return personal_data.find_spans(docs, personal_data.fit(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ),
        sha2(format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = held_out(7, 2)
    model = likelihood.fit(docs.where(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return likelihood.score(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        col("unigram_score").alias("base_score"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `SITE_RULES`, falling back to host reputation.

    Pages are joined to labels using the last number in the URL path as `doc_id`. A page is bad if its document is
    labelled toxic or low quality, or its URL contains one of the `SPAM_WORDS`. Other labelled pages are good, and
    the rest remain unlabelled.
    """
    pages = PAGES.read(spark, data_dir).select("page_id", "url")
    doc_id = regexp_extract(
        extract_path(col("url")), "(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("bigint")
    labels = (
        LABELS.read(spark, data_dir)
        .groupBy("doc_id")
        .agg(expr("any(toxic = 1 OR quality = 0) AS poor"))
    )
    # The join key can be heavily skewed: many paths may end in the same number or have none.
    pages = pages.withColumn("doc_id", doc_id)
    pages_with_doc_id = pages.where("doc_id IS NOT NULL")
    labelled = runtime.size_aware_join(
        pages_with_doc_id,
        runtime.checkpoint_with_metrics(labels),
        ["doc_id"],
        "left",
        spread_by=["page_id"],
    )
    labelled = labelled.unionByName(
        pages.where("doc_id IS NULL"), allowMissingColumns=True
    )
    is_spam = col("url").rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return classify_pages(
        labelled.withColumn("bad", when(is_spam, True).otherwise(col("poor"))),
        SITE_RULES,
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough text remains after line cleaning."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    cleaned = line_cleaning.clean_documents(DOCUMENTS.read(spark, data_dir))
    return cleaned.select("doc_id", *metric_cols, "base_failed", "kept", "lost_share")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using an 85% similarity threshold."""
    return find_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), SimilarityConfig(percent=85)
    )

"""Queries that run the operators with production settings, given a session and a data directory.

``sql/<name>.sql`` holds the equivalent SQL for those query columns that can be expressed in SQL.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.decontamination import find_benchmark_passages
from wagerlake.llm.jaccard_join import link_similar_documents
from wagerlake.llm.line_dedup import remove_boilerplate_lines
from wagerlake.llm.mixing import mix_sources, compute_tempered_shares
from wagerlake.llm.quality_classifier import fit_quality_model, score_quality
from wagerlake.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wagerlake.llm.shingle_sets import SimilarityConfig
from wagerlake.llm.toxicity import fit_toxicity_model, score_toxicity
from wagerlake.llm.training import is_held_out
from wagerlake.sources.warehouse import Warehouse

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from the labels table as ``label``, excluding held-out rows."""
    labels = read(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def sql_definition(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _select_predictions(
    scored_docs: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    network = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, network), "quality", MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), "toxicity", MIN_TOXICITY)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter flags, using high-quality documents as the trusted set."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    trusted = load_training_labels(spark, data_dir, "quality").where("label = 1")
    scored_docs = apply_quality_rules(docs, fit_log_ratios(docs, trusted))
    return scored_docs.select(
        *scored_docs.drop("text", "log_ratio").columns, "log_ratio"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and links at 85% Jaccard similarity of 4-word shingles."""
    docs = read(spark, data_dir, "documents")
    return link_similar_documents(docs, SimilarityConfig(words=4, percent=85))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in eight or more sources from each document's text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise benchmark contamination per document: overlapping words and matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_benchmark_passages(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document read schedule, weighting each source by the square root of its size."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    docs_with_size = docs.withColumn(
        "n_chars", F.zeroifnull(F.length("text")).cast("bigint")
    )
    return mix_sources(docs_with_size, compute_tempered_shares(docs)).drop("text")

"""Build an ordered training mixture from raw documents.

The pipeline removes toxic documents, boilerplate lines, near duplicates and benchmark-contaminated
documents, then mixes the rest by source. Each stage takes a SparkSession, the previous stage's
output, and the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake import build_session
from wagerlake.core.scratch import materialise
from wagerlake.llm.batches import configure_arrow_batch_size
from wagerlake.llm.decontamination import find_benchmark_passages
from wagerlake.llm.jaccard_join import drop_near_duplicates
from wagerlake.llm.line_dedup import remove_boilerplate_lines
from wagerlake.llm.mixing import mix_sources, compute_tempered_shares
from wagerlake.llm.queries import MIN_TOXICITY, read, load_training_labels
from wagerlake.llm.toxicity import fit_toxicity_model, score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labels in ``sf_dir`` and drop toxic documents (none without labels)."""
    configure_arrow_batch_size(spark)
    labels = load_training_labels(spark, sf_dir, "toxic")
    model = fit_toxicity_model(read(spark, sf_dir, "documents"), labels)
    return (
        score_toxicity(docs, model)
        .where(F.col("toxicity") < MIN_TOXICITY)
        .select(COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping each only in the first document containing it.

    Documents left blank by the removal are dropped. Those already null or blank are kept.
    """
    stripped_df = remove_boilerplate_lines(docs.select(COLUMNS), keep_first=True)
    is_unchanged = F.col("n_lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = stripped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    configure_arrow_batch_size(spark)
    overlap_df = find_benchmark_passages(
        docs.select(COLUMNS), read(spark, sf_dir, "benchmark")
    )
    return overlap_df.where("size(hit_words) = 0").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight sources by the square root of their size; ``position`` gives the training order."""
    return mix_sources(docs.select(COLUMNS), compute_tempered_shares(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the mixture to a new directory in training order."""
    parser = argparse.ArgumentParser(
        description="Build a training mixture from raw documents"
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    mixture_df = run(build_session("wagerlake-corpus"), args.tables)
    mixture_df.orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()

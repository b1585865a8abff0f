"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the auxiliary tables. All but
the last preserve the input columns, including extra ones. Null text is treated as empty but stays
null, rows with null ids are processed like any other, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from earnmark.llm import decontamination, secret_scan, simhash, toxicity
from earnmark.llm.frames import stored
from earnmark.llm.queries import packing_plan, read_table, toxicity_training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return toxicity.drop_toxic(docs, toxicity_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, with the lowest id. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for texts that contain it."""
    redacted_df = secret_scan.redact_secrets(docs)
    has_placeholder = col("text").contains(secret_scan.PLACEHOLDER)
    n_chars = when(has_placeholder, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1,024-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

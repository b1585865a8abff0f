"""Queries that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang) and, as needed, ``labels.parquet``
(doc_id, toxic), ``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id,
embedding). The SQL constants are DuckDB reference queries that the tests compare results against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    transform,
)

from earnmark.llm import (
    decontamination,
    language_model,
    nearest,
    packing,
    quality,
    repeats,
)
from earnmark.llm import secret_scan, simhash, toxicity
from earnmark.llm.frames import assign_fold

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in four of five folds. The remaining fold is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, with ``predicted`` set to 1 at 0.5 or above.

    Labels of ``held_out`` documents are excluded from training. ``rejected`` is determined by the
    ``threshold`` for the document's language.
    """
    docs = read_table(spark, data_dir, "documents")
    return toxicity.classify_documents(
        docs, toxicity_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex ``fingerprint`` and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed byte and span counts, and a hash of the remaining text.

    Only repeats of at least 400 bytes are removed, so a repeated passage of over 50 words may be
    kept. The last two columns cover all repeated passages of over 50 words, removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    return repeats.remove_repeats(docs, report=repeats.WORD_PASSAGES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(reported, 0L, (total, s) -> total + s.end - s.start) AS n_passage_bytes",
        "size(reported) > 0 AS has_repeated_passage",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality ``score`` and ``keep`` flag."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of known-pattern secrets, plus all ``spans``."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    pattern_spans = F.filter("spans", lambda span: span.kind != secret_scan.RANDOM_KIND)
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each id divisible by 50."""
    vectors = nearest.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return nearest.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.report_contamination(docs, benchmark)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's placement, with its token ids replaced by their CRC-32."""
    chunks = packing.chunk_documents(docs)
    return packing.pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 1,024-token sequences, one row per chunk."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the HMM and the unigram baseline.

    Both are trained on six of seven folds; the remaining fold is marked ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(7).eqNullSafe(2)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )

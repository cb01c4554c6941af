"""Ready-to-run queries that apply the corpus operators to a directory of Parquet tables.

Each takes `(spark, data_dir)`, applies its operator to a whole table with default parameters,
and reduces large outputs to counts and SHA-256 digests that are easy to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.llm import (
    bpe,
    decontamination,
    licenses,
    near_duplicates,
    personal_data,
    repeats,
)
from bizhours.llm.language_model import PpmModel, compute_unigram_scores
from bizhours.llm.neighbours import GraphIndex
from bizhours.llm.toxicity import REJECT_THRESHOLD, ClassifierChain

RANK_FILE_NAME = "byte_bpe_multi_50k.tiktoken"
LABEL_CHAIN = ("quality", "toxic")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_rank_file() -> str:
    """Return the path of the multilingual vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE_NAME)


def is_held_out(id_col: str) -> Column:
    """Return a boolean column that holds out about one in seven ids from training, by hash."""
    return (F.crc32(F.col(id_col).cast("string")) % 7).eqNullSafe(2).alias("held_out")


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain for `LABEL_CHAIN` on the `documents` and `labels` tables."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return ClassifierChain.train(docs, labels, LABEL_CHAIN)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, default_rank_file()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether it is the one to keep."""
    classes = near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return classes.withColumn("keep", F.expr("doc_id = class_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    overlaps = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        F.expr("n_hit > 0 AS contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and PPM log10 probabilities, and its held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    training = docs.filter(~is_held_out("doc_id"))
    scores = compute_unigram_scores(training, docs).join(
        PpmModel.train(training).score(docs), "document"
    )
    return scores.select(
        "document.doc_id", is_held_out("document.doc_id"), *scores.columns[1:]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts and digest, and all spans, including term spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans_template = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    count_template = "bigint(size(filter(spans, s -> s.kind = '{0}'))) AS n_{0}"
    identifiers = F.expr(spans_template.format("filter(spans, s -> s.kind != 'term')"))
    return personal_data.find_personal_data(docs).select(
        "doc_id",
        *(
            F.expr(count_template.format(kind))
            for kind in personal_data.IDENTIFIER_PATTERNS
        ),
        _list_digest(identifiers).alias("base_sha256"),
        F.array_join(F.expr(spans_template.format("spans")), ",").alias("spans"),
        F.expr(count_template.format("term")),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the retained text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    single_spaced = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return repeats.remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document quotes or names, with their spans and maximum coverage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans_sql = "transform(licenses, m -> concat_ws(':', m.license, m.start, m.end))"
    return licenses.scan_licenses(docs).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_matches",
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS licenses",
        "nvl(array_max(licenses.coverage), 0) AS coverage",
        f"array_join({spans_sql}, ',') AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probability of each label in the chain."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_toxicity_chain(spark, data_dir).predict(docs)
    return scored.selectExpr(
        "doc_id", f"p_toxic >= {REJECT_THRESHOLD} AS toxic", "p_toxic", "p_quality"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search_to_recall(
        embeddings.filter("vec_id % 20 = 0"), 20
    )


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)

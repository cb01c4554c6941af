"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, data_dir)` and processes the previous stage's full output. All but
the last return the columns of `docs`. `data_dir` holds the Parquet tables `documents`, `labels`
and `benchmark`. Null texts are treated as empty, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.llm import bpe, decontamination, near_duplicates, personal_data
from bizhours.llm.frames import store
from bizhours.llm.queries import default_rank_file, read_table, train_toxicity_chain
from bizhours.scratch import release


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents in `data_dir` and drop toxic rows."""
    return train_toxicity_chain(spark, data_dir).drop(docs, "toxic")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest ID, and all rows with a null ID."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, and update `n_chars` if present."""
    masked_df = personal_data.sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `round_trip` flag for lossless decoding."""
    token_metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.expr("decoded = binary(coalesce(text, ''))"),
    }
    return (
        bpe.round_trip(docs, default_rank_file())
        .withColumns(token_metrics)
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        output_df = store(stage(spark, docs, data_dir))
        if stage_index:
            release(docs)
        docs = output_df
    return docs

"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.frames import (
    add_columns,
    filter_by_annotation,
    release_unused_memory,
    slice_batches,
    store,
    valid_utf8_text,
)
from bizhours.llm.linear import (
    NUM_FEATURES,
    LogisticModel,
    Sparse,
    extract_text_features,
)

# Probability threshold for rejection, assuming a false negative costs three false positives.
REJECT_THRESHOLD = 0.25


@dataclass(frozen=True)
class ClassifierChain:
    """One logistic model per category, each using the text and earlier models' probabilities."""

    categories: Sequence[str]
    models: Sequence[LogisticModel]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        folds: int = 4,
        sample_rows: int = 20_000,
        sample_bytes: int = 24 << 20,
    ) -> "ClassifierChain":
        """Train a model per category, in order. `labels` has `doc_id` and a 0/1 column for each.

        Later models train on out-of-fold predictions from earlier ones, so their weights reflect
        how well those predictions generalize to unseen texts.

        Training uses a random sample of distinct, untruncated labelled texts, capped by
        `sample_rows` and `sample_bytes`. The sample is stratified: half of each limit is reserved
        for positives of the last category, and sample weights restore the true class proportions.
        Duplicate texts are positive if any copy is. A null label excludes a text from that
        category only, and a category with no positive examples rejects nothing.
        """
        sample_limits = (sample_rows, sample_bytes)
        models = _fit_chain(
            _sample(docs, labels, categories, *sample_limits), len(categories), folds
        )
        release_unused_memory()
        return cls(tuple(categories), models)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Score the full text and add `p_<category>` for each category, without a shuffle.

        Null text is scored as empty, and duplicate rows are each scored.
        """
        models = self.models

        def make_predictor():
            feature_mask = np.zeros(NUM_FEATURES, bool)
            feature_mask[np.concatenate([model.columns for model in models])] = True

            def predict_batch(texts: pa.Array) -> np.ndarray:
                features = extract_text_features(texts, feature_mask)
                chain_features = np.ones((len(texts), 1))
                for model in models:
                    chain_features = np.column_stack(
                        [chain_features, model.probabilities(features, chain_features)]
                    )
                return chain_features.T[1:]

            return predict_batch

        output_schema = ", ".join(
            f"`p_{category}` double" for category in self.categories
        )
        return add_columns(docs, [valid_utf8_text()], output_schema, make_predictor)

    def drop(
        self, docs: DataFrame, category: str, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the unmodified rows whose probability of `category` is below `threshold`."""
        return filter_by_annotation(
            docs, self.predict, F.col(f"`p_{category}`") < threshold
        )


def _sample(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int, size: int
) -> pa.Table:
    """Collect a stratified training sample with `text`, `digest`, `weight` and `label_<index>`."""
    label_cols = [f"label_{index}" for index in range(len(categories))]
    label_aggs = (
        F.max(F.col(f"`{c}`").cast("boolean")).alias(n)
        for c, n in zip(categories, label_cols)
    )
    texts = docs.select("doc_id", valid_utf8_text()).withColumn(
        "digest", F.xxhash64("text")
    )
    labelled = store(
        texts.selectExpr("doc_id", "digest", "octet_length(text) AS size")
        .join(labels.groupBy("doc_id").agg(*label_aggs), "doc_id")
        .groupBy("digest", "size")
        .agg(*(F.max(name).alias(name) for name in label_cols))
    )

    strata = []
    is_positive = F.col(label_cols[-1]).eqNullSafe(True)
    for stratum in (labelled.filter(is_positive), labelled.filter(~is_positive)):
        candidates = stratum.filter(F.col("size") <= size // 2).orderBy("digest")
        stratum_sample = candidates.limit(rows // 2).toArrow()
        stratum_sample = stratum_sample.filter(
            np.cumsum(stratum_sample["size"].to_numpy()) <= size // 2
        )
        weights = np.full(
            len(stratum_sample), stratum.count() / max(len(stratum_sample), 1)
        )
        strata.append(stratum_sample.append_column("weight", pa.array(weights)))
    sampled_labels = docs.sparkSession.createDataFrame(
        pa.concat_tables(strata).combine_chunks()
    )
    sample = (
        texts.drop("doc_id")
        .join(F.broadcast(sampled_labels), "digest")
        .dropDuplicates(["digest"])
    )
    return sample.toArrow().sort_by("digest")


def _fit_chain(sample: pa.Table, num_labels: int, folds: int) -> list[LogisticModel]:
    # Add the empty text as a negative example for every category so no training set is empty.
    empty_example = {"text": "", "digest": 0, "weight": 1.0, "size": 0}
    empty_example |= {
        f"label_{label_index}": False for label_index in range(num_labels)
    }
    sample = pa.concat_tables(
        [pa.Table.from_pylist([empty_example], sample.schema), sample]
    )

    features = Sparse.stacked(
        extract_text_features(batch["text"])
        for batch in slice_batches(sample.to_batches())
    )
    fold_ids = sample["digest"].to_numpy() % folds
    models = []
    chain_features = np.ones((len(sample), 1))
    for label_index in range(num_labels):
        label_column = sample[f"label_{label_index}"]
        labels = label_column.fill_null(False).to_numpy()
        weights = sample["weight"].to_numpy() * label_column.is_valid().to_numpy()
        models.append(LogisticModel.fit(features, chain_features, labels, weights))
        if label_index < num_labels - 1:
            out_of_fold_probs = np.empty(len(sample))
            for holdout_mask in (fold_ids == fold for fold in range(folds)):
                model = LogisticModel.fit(
                    features, chain_features, labels, weights * ~holdout_mask
                )
                out_of_fold_probs[holdout_mask] = model.probabilities(
                    features, chain_features
                )[holdout_mask]
            chain_features = np.column_stack([chain_features, out_of_fold_probs])
    return models

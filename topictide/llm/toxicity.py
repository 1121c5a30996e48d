"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from the labels, so it works in whatever languages they cover. A lexicon overfits its own
training texts, so features are computed out of fold: each training text uses a lexicon fitted on the other folds.
One fold is held out from tree training and used for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.llm.arrays import (
    offsets_to_segment_ids,
    find_run_starts,
    slice_by_size,
    slice_text_batches,
)
from topictide.llm.rows import nest_columns, unnest_columns, once, text_or_empty
from topictide.llm.scratch import ScratchTable, releasing_shuffles
from topictide.llm.simhash import hash_shingles
from topictide.llm.toxicity_features import (
    FEATURES,
    build_term_forms,
    extract_text_features,
)
from topictide.llm.words import EncodedWords, split_on_whitespace
from topictide.operators.ordering import top_n_per_group
from topictide.session import create_local_dataframe

NUM_FOLDS = 5
THRESHOLD = 0.5
BYTES_AT_ONCE = 2**21
MAX_TERM_BYTES = 64


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_training_rows`` labelled documents are used, sampled by a hash of their id.

    That limit bounds the label broadcast, and ``lexicon_size`` bounds the lexicon broadcast. A term qualifies for the
    lexicon if it occurs in at least ``min_toxic_texts`` toxic texts and the toxic rate of the texts containing it is
    at least halfway between the base rate and 1.
    """

    max_training_rows: int = 200_000
    lexicon_size: int = 50_000
    min_toxic_texts: int = 3
    trees: int = 20
    tree_depth: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Terms and their log odds ratios. Column f of ``weights`` excludes fold f, and the last column uses all folds."""

    terms: pa.Array
    weights: np.ndarray

    def features(self, spark: SparkSession, text: Column, fold: Column) -> Column:
        lexicon_broadcast = spark.sparkContext.broadcast((self.terms, self.weights))

        @F.arrow_udf("array<double>")
        def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
            batch_slices = slice_by_size(texts, BYTES_AT_ONCE)
            feature_matrix = np.concatenate(
                [
                    extract_text_features(
                        texts[batch_slice],
                        *lexicon_broadcast.value,
                        folds[batch_slice].to_numpy(),
                    )
                    for batch_slice in batch_slices
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                feature_matrix.reshape(-1), len(FEATURES)
            ).cast(pa.list_(pa.float64()))

        return array_to_vector(once(extract_features)(text, fold)).alias("features")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Without trees (e.g. when the labels lack a class), every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability that the text is toxic.

        Identical texts get the same score, and null is treated as empty.
        """
        if self.trees is None:
            return unnest_columns(
                nest_columns(docs), {"toxicity": F.lit(self.base_rate)}
            )
        features_df = nest_columns(
            docs,
            self.lexicon.features(docs.sparkSession, text_or_empty(), F.lit(NUM_FOLDS)),
        )
        return unnest_columns(
            self.calibration.transform(
                _with_toxic_probability(self.trees, features_df)
            ),
            {"toxicity": F.col("toxicity")},
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        scored = self.score(nest_columns(docs, F.col("text")))
        return unnest_columns(scored.filter(F.col("toxicity") < threshold), {})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Label rows containing a null are ignored, and an id with several labels is toxic if any of them is. Exact duplicates
    and most near-duplicates count once. If there are no labels, the model scores every text 0.
    """
    with ScratchTable(_deduplicate_training_texts(docs, labels, settings)) as texts:
        class_counts = np.zeros((NUM_FOLDS, 2))
        for fold, label, count in texts.groupBy("fold", "label").count().collect():
            class_counts[fold, label] = count
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts[1:].sum(axis=0).all():
            return ToxicityModel(base_rate)
        lexicon = _fit_lexicon(texts, base_rate, settings)
        features = lexicon.features(docs.sparkSession, F.col("text"), F.col("fold"))
        examples_table = ScratchTable(
            texts.select("fold", F.col("label").cast("double"), features).hint(
                "rebalance"
            )
        )
    with examples_table as examples:
        classifier = GBTClassifier(
            maxIter=settings.trees, maxDepth=settings.tree_depth, seed=settings.seed
        )
        gbt_model = classifier.setParams(
            stepSize=0.2, minInstancesPerNode=3, maxBins=128
        ).fit(examples.filter("fold > 0"))
        # Two anchor points keep the calibration curve defined and spanning 0 to 1, however small the holdout fold is.
        anchor_points = create_local_dataframe(
            docs.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "vote double, label double"
        )
        calibration_df = (
            _with_toxic_probability(gbt_model, examples.filter("fold = 0"))
            .select("vote", "label")
            .union(anchor_points)
        )
        calibration_model = IsotonicRegression(
            featuresCol="vote", predictionCol="toxicity"
        ).fit(calibration_df)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration_model)


def _with_toxic_probability(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "vote", vector_to_array("probability")[1]
    )


def _deduplicate_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts, keep one per label and minimum shingle hash, and assign folds.

    Without deduplication, every word of a heavily duplicated toxic text would appear toxic.
    """
    doc_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    # Pre-filter to about twice the sample size to bound the input of the task that takes the smallest sample keys.
    sample_key = F.pmod(
        F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(doc_labels.count() + 1)
    )
    candidates = doc_labels.filter(sample_key < 2 * settings.max_training_rows)
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(
        settings.max_training_rows
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    min_hash = F.coalesce(F.array_min(hash_shingles(F.col("text"), 3)), F.lit(0))
    deduplicated = top_n_per_group(
        texts.withColumn("family", min_hash),
        ["family", "label"],
        ["doc_id", "text"],
        1,
        "copy",
    )
    return deduplicated.select(
        "text",
        "label",
        F.pmod(F.xxhash64("family"), F.lit(NUM_FOLDS)).cast("int").alias("fold"),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency within each batch, by fold and label."""
    for batch in slice_text_batches(batches, BYTES_AT_ONCE):
        words = split_on_whitespace(batch["text"])
        text_indices = offsets_to_segment_ids(words.offsets)
        fold_label_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        forms = build_term_forms(words.distinct)
        terms = EncodedWords.of(pa.concat_arrays(forms), words.offsets)
        pairs = np.sort(
            (
                text_indices << 32 | terms.codes.reshape(len(forms), -1)[:, words.codes]
            ).reshape(-1)
        )
        pairs = pairs[find_run_starts(pairs)]
        bin_indices = (pairs & 0xFFFFFFFF) * 2 * NUM_FOLDS + fold_label_ids[pairs >> 32]
        counts = np.bincount(
            bin_indices, minlength=len(terms.distinct) * 2 * NUM_FOLDS
        ).reshape(-1, 2 * NUM_FOLDS)
        yield pa.record_batch(
            [terms.distinct, *counts.T], ["term", *_count_column_names()]
        )


def _count_column_names() -> list[str]:
    return [
        f"{class_name}_{fold}"
        for fold in range(NUM_FOLDS)
        for class_name in ("clean", "toxic")
    ]


def _fit_lexicon(
    texts: DataFrame, base_rate: float, settings: ToxicitySettings
) -> Lexicon:
    def count_texts(class_name: str, excluded_fold: int) -> Column:
        return sum(
            F.sum(f"{class_name}_{fold}")
            for fold in range(NUM_FOLDS)
            if fold != excluded_fold
        )

    def compute_weight(excluded_fold: int) -> Column:
        toxic_count = count_texts("toxic", excluded_fold)
        clean_count = count_texts("clean", excluded_fold)
        is_predictive = (toxic_count >= settings.min_toxic_texts) & (
            toxic_count >= (toxic_count + clean_count) * (1 + base_rate) / 2
        )
        return F.when(
            is_predictive,
            F.log1p(toxic_count / base_rate) - F.log1p(clean_count / (1 - base_rate)),
        ).otherwise(0.0)

    ranked_terms = (
        texts.mapInArrow(
            _count_document_frequencies,
            ", ".join(
                ["term string", *(f"{name} bigint" for name in _count_column_names())]
            ),
        )
        .filter(F.octet_length("term") <= MAX_TERM_BYTES)
        .groupBy("term")
        .agg(F.array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
    )
    with releasing_shuffles(texts.sparkSession):
        terms, weights = (
            column.combine_chunks()
            for column in ranked_terms.limit(settings.lexicon_size).toArrow()
        )
    return Lexicon(terms, weights.flatten().to_numpy().reshape(-1, NUM_FOLDS + 1))

"""Toxicity scoring with weak supervision, based on Snorkel (Ratner et al., 2017).

Labeling functions (lexicons and regex patterns) vote on every document. Any available labels are used to learn extra
lexicons, including for languages that the built-in ones do not cover. A generative label model estimates the labeling
functions' accuracies and correlations from the votes on the whole corpus, and converts each document's votes into a
probability that it is toxic. A logistic regression on words, stems and labeling function hits is trained on these
soft labels, and is the only model used for scoring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from profilemill.llm.arrays import Ragged
from profilemill.llm.corpus import make_arrow_udf, with_struct_fields
from profilemill.llm.label_model import LabelModel, fit_label_model, sigmoid
from profilemill.llm.toxicity_voters import (
    CueColumnMapping,
    LabelingFunctions,
    cues_met,
)
from profilemill.session import Scratch

_NUM_LEARNED_LABELING_FUNCTIONS = 8
_SHARED_COLUMNS = 16
_MIN_TOXIC_DOCS = 3
_MIN_PRECISION = 0.7
_REGULARIZATION = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    cues: CueColumnMapping
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = 20_000,
    max_training: int = 20_000,
    num_dedicated_columns: int = 128,
) -> ToxicityModel:
    """Train on the ``text`` of ``docs_df`` and on ``labels_df``, which maps a ``doc_id`` to a 0/1 ``toxic`` label.

    Votes are counted over all documents. At most ``max_labelled`` labels are used, and the classifier is fitted on at
    most ``max_training`` documents. Both are sampled by a hash of the id. Every predictive word and stem in the samples
    is a feature: the top ``num_dedicated_columns`` get their own weight, and the rest are bucketed so that cues with
    similar scores share one.

    Null labels and ids with conflicting labels are treated as unlabelled, and ``labels_df`` may be empty. Null text is
    treated as empty, texts are deduplicated within each sample, and an empty corpus yields a model that flags nothing.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select("doc_id", make_valid_utf8("text").alias("text"))
    cues = make_arrow_udf(spark, cues_met, "array<struct<cue: long, hits: long>>")(
        "text"
    ).alias("cues")
    consistent_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(avg(col("toxic").cast("double")).alias("label"))
        .where(col("label").isin(0, 1))
    )

    with Scratch(spark) as scratch:
        gold_labels_df = broadcast(
            scratch.keep(_sample_by_hash(consistent_labels_df, max_labelled))
        )
        labelled_df = scratch.keep(
            _deduplicate_texts(texts_df.join(gold_labels_df, "doc_id")).select(
                "label", cues
            )
        )
        labeling_fns = _learn_labeling_functions(labelled_df, scratch)
        vote_bits = 1 << np.arange(len(labeling_fns.names))

        def pack_votes(batch: pa.Array) -> pa.Array:
            return pa.array(labeling_fns.votes(batch) @ vote_bits)

        votes_df = texts_df.join(gold_labels_df, "doc_id", "left").withColumn(
            "ballot", make_arrow_udf(spark, pack_votes, "long")("text")
        )
        # There are at most three rows for each combination of votes.
        vote_counts = votes_df.groupBy("ballot", "label").count().toArrow()
        votes = (vote_counts["ballot"].to_numpy()[:, None] & vote_bits > 0).astype(
            np.int64
        )
        label_model = fit_label_model(
            votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
        )

        def predict_soft_labels(batch: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(labeling_fns.votes(batch)))

        sampled_ids_df = broadcast(
            scratch.keep(
                _sample_by_hash(texts_df.select("doc_id").distinct(), max_training)
            )
        )
        sample_df = _deduplicate_texts(
            texts_df.join(sampled_ids_df, "doc_id").join(
                gold_labels_df, "doc_id", "left"
            )
        )
        soft_label = coalesce(
            "label", make_arrow_udf(spark, predict_soft_labels, "double")("text")
        )
        sample_df = scratch.keep(
            sample_df.select("text", soft_label.alias("label"), cues)
        )
        cue_mapping = _assign_feature_columns(
            _rank_cues(_select_predictive_cues(sample_df)), num_dedicated_columns
        )
        return ToxicityModel(
            labeling_fns,
            label_model,
            cue_mapping,
            *_fit_classifier(sample_df, labeling_fns, cue_mapping, scratch),
        )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

    The score depends only on ``text``, which is never truncated. Null or empty text is scored as a text with no cues.
    Duplicate rows get the same score, an empty DataFrame stays empty, and existing columns of these names are replaced.
    """
    labeling_fns = model.voters
    cue_mapping = model.cues
    weights = model.weights
    intercept = model.intercept

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _extract_features(texts, labeling_fns, cue_mapping) @ weights
                + intercept
            )
        )

    scored_df = docs_df.withColumn(
        "score",
        make_arrow_udf(docs_df.sparkSession, predict_proba, "double")(
            make_valid_utf8("text")
        ),
    )
    return with_struct_fields(
        scored_df, struct((col("score") >= 0.5).cast("int").alias("predicted"))
    )


def _extract_features(
    texts: pa.Array, labeling_fns: LabelingFunctions, cue_mapping: CueColumnMapping
) -> np.ndarray:
    """Return the hit count and the hits per 100 words for each labeling function and cue column.

    Values go through a saturating transform that maps 1 to 1 and is bounded by 2.
    """
    hit_counts, word_counts = labeling_fns.counts(texts, cue_mapping)
    raw_features = np.hstack(
        [hit_counts, hit_counts * 100 / np.maximum(word_counts, 1)[:, None]]
    )
    return 2 * raw_features / (raw_features + 1)


def _sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Deduplicate by text, averaging labels, so neutral words in a heavily duplicated toxic text do not look toxic."""
    return df.groupBy("text").agg(avg("label").alias("label"))


def _select_predictive_cues(sample_df: DataFrame) -> DataFrame:
    """Return the cues that meet the minimum support and precision for the toxic class."""
    cue_stats_df = (
        sample_df.select("label", inline("cues"))
        .groupBy("cue")
        .agg(
            F.round(F.sum("label"), 6).alias("toxic"),
            count("*").alias("docs"),
            F.sum("hits").alias("hits"),
        )
    )
    return cue_stats_df.where(
        (F.round("toxic") >= _MIN_TOXIC_DOCS)
        & (col("toxic") / (col("docs") + 1) >= _MIN_PRECISION)
    )


def _rank_cues(predictive_cues_df: DataFrame) -> pa.Table:
    """Sort cues by descending ``worth`` (toxic minus non-toxic document count), then by descending hits."""
    cues = predictive_cues_df.select(
        "cue", "hits", (2 * col("toxic") - col("docs")).alias("worth")
    ).toArrow()
    return cues.sort_by(
        [("worth", "descending"), ("hits", "descending"), ("cue", "ascending")]
    )


def _assign_feature_columns(
    ranked_cues: pa.Table, num_dedicated_columns: int
) -> CueColumnMapping:
    ranks = np.arange(len(ranked_cues))
    scores = ranked_cues["worth"].to_numpy()
    shared_columns = num_dedicated_columns + np.clip(
        np.rint(scores).astype(np.int64), 0, _SHARED_COLUMNS - 1
    )
    return CueColumnMapping(
        ranked_cues["cue"].to_numpy(),
        np.where(ranks < num_dedicated_columns, ranks, shared_columns),
    )


def _learn_labeling_functions(
    sample_df: DataFrame, scratch: Scratch
) -> LabelingFunctions:
    """Learn lexicons by greedy set cover, repeatedly selecting the cue that best covers the remaining toxic documents."""
    predictive_cues_df = scratch.keep(_select_predictive_cues(sample_df))
    candidates = _rank_cues(predictive_cues_df)["cue"].to_numpy()
    if not len(candidates):
        return LabelingFunctions()
    indexed_df = sample_df.withColumn("doc", monotonically_increasing_id())
    doc_cues_df = indexed_df.select("doc", "label", explode("cues.cue").alias("cue"))
    matches = doc_cues_df.join(predictive_cues_df, "cue", "left_semi").toArrow()
    _, first_indices, doc_indices = np.unique(
        matches["doc"].to_numpy(), return_index=True, return_inverse=True
    )
    order = np.argsort(candidates)
    cue_indices = order[
        np.searchsorted(candidates, matches["cue"].to_numpy(), sorter=order)
    ]
    doc_weights = 2 * matches["label"].to_numpy()[first_indices] - 1

    selected = []
    while (
        gains := np.bincount(cue_indices, doc_weights[doc_indices], len(candidates))
    ).max() >= _MIN_TOXIC_DOCS:
        selected.append(int(candidates[gains.argmax()]))
        doc_weights[doc_indices[cue_indices == gains.argmax()]] = 0
    return LabelingFunctions(
        tuple(
            tuple(selected[i::_NUM_LEARNED_LABELING_FUNCTIONS])
            for i in range(min(len(selected), _NUM_LEARNED_LABELING_FUNCTIONS))
        )
    )


def _fit_classifier(
    sample_df: DataFrame,
    labeling_fns: LabelingFunctions,
    cue_mapping: CueColumnMapping,
    scratch: Scratch,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and intercept.

    Each document contributes an example to both classes, weighted by the class probability.
    """
    num_features = 2 * (len(labeling_fns.names) + cue_mapping.width)

    def featurize(texts: pa.Array) -> pa.Array:
        return Ragged(
            _extract_features(texts, labeling_fns, cue_mapping)
            .astype(np.float64)
            .ravel(),
            np.arange(len(texts) + 1) * num_features,
        ).to_lists()

    features_df = sample_df.select(
        make_arrow_udf(sample_df.sparkSession, featurize, "array<double>")(
            "text"
        ).alias("features"),
        "label",
    )
    # One all-zero example per class keeps the fit well-defined when the sample is empty or has only one class.
    pseudo_example_df = sample_df.sparkSession.range(1).select(
        array_repeat(lit(0.0), num_features).alias("features"), lit(0.1).alias("label")
    )
    aggregated_df = (
        features_df.unionByName(pseudo_example_df)
        .groupBy("features")
        .agg(F.sum("label").alias("toxic"), count("*").alias("docs"))
    )
    label_weights = posexplode(array(col("docs") - col("toxic"), "toxic")).alias(
        "label", "weight"
    )
    train_df = scratch.keep(
        aggregated_df.select("features", label_weights).where(col("weight") > 0)
    )

    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / train_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        train_df.coalesce(1).withColumn("features", array_to_vector("features"))
    )
    return model.coefficients.toArray(), model.intercept

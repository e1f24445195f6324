"""Score document quality from the text and its source site.

A random forest over shape and lexical features produces each text's evidence, which is discounted
if its spelling differs from that of high-quality texts. Bayes' rule then replaces the base rate of
the training labels with the prior for the document's host and path.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    xxhash64,
)

from tastemesh.llm.classify.diction import N_FOLDS, LexicalModel
from tastemesh.llm.classify.shrinkage import with_priors
from tastemesh.llm.classify.text_shape import compute_shape_features
from tastemesh.llm.common.batches import Columns, map_slices
from tastemesh.llm.common.joins import (
    bounded_sample,
    materialize_and_cleanup,
    anti_join,
)
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.tables import select_texts
from tastemesh.plans.lineage import tidy
from tastemesh.plans.skew import hash_salt

RANDOM_FOREST_PARAMS = {
    "numTrees": 32,
    "maxDepth": 7,
    "maxBins": 64,
    "minInstancesPerNode": 2,
    "seed": 42,
}

# Clip probabilities this far from 0 and 1, so strong text evidence can outweigh any site prior.
EVIDENCE_MARGIN = 0.001
PRIOR_MARGIN = 0.05

# Prior log-odds that a text is not random noise.
SPELLING_PRIOR = 7.0

FEATURES_SCHEMA = "doc_id long, host long, path long, is_blank boolean, spelling double, shape array<float>"


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory; both are null if invalid."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


@tidy
def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Train on at most ``max_training_rows`` labelled documents, then score every document.

    ``labels`` has ``doc_id`` and a ``quality`` of 1 or 0; other values are ignored. Returns one row
    per input row: ``doc_id``, the classifier's ``evidence``, the posterior ``host_quality`` and
    ``path_quality``, the combined probability ``score``, and ``kept``, which is true if the score
    is at least ``threshold``. Site statistics cover all documents, labelled or not.

    Null or blank texts score 0. A null host or path forms its own group. IDs may be null or
    duplicated, and texts may have any length. If the labelled documents do not include both
    classes, no classifier is trained and every non-blank text is treated as high quality. Other
    columns are dropped, and empty input produces empty output.
    """
    site_keys = (
        xxhash64(column).alias(name)
        for name, column in (("host", host), ("path", path))
    )
    texts_df = select_texts(documents, *site_keys).withColumn(
        "fold", hash_salt(N_FOLDS, "doc_id")
    )
    train_labels_df = broadcast(
        _sample_training_labels(texts_df, labels, max_training_rows)
    )
    lexical_model = texts_df.sparkSession.sparkContext.broadcast(
        LexicalModel.learn(texts_df.join(train_labels_df, "doc_id"))
    )
    features_df = materialize_and_cleanup(
        map_slices(texts_df, partial(_extract_features, lexical_model), FEATURES_SCHEMA)
    )
    predictions_df, base_rate = _classify(
        features_df, train_labels_df, max_training_rows
    )
    evidence = when(col("is_blank"), 0.0).otherwise(col("evidence")).alias("evidence")
    scored_df = with_priors(
        materialize_and_cleanup(
            predictions_df.select("doc_id", "host", "path", "is_blank", evidence)
        )
    )

    log_odds = (
        _logit(col("evidence"), EVIDENCE_MARGIN)
        + _logit(col("prior"), PRIOR_MARGIN)
        - _logit(lit(base_rate), PRIOR_MARGIN)
    )
    score = when(col("is_blank"), 0.0).otherwise(_sigmoid(log_odds))
    decision_cols = score.alias("score"), (score >= threshold).alias("kept")
    return scored_df.select(
        "doc_id", "evidence", "host_quality", "path_quality", *decision_cols
    )


@tidy
def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the documents that ``score_quality`` rejects, preserving all columns.

    Filtering is by ID: rows that share an ID are all dropped if any of them is rejected, and rows
    with a null ID are always kept.
    """
    scores_df = score_quality(documents, labels, host, path, threshold)
    return anti_join(documents, scores_df.where("NOT kept").select("doc_id"))


def _sample_training_labels(
    texts_df: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    typed_df = labels.selectExpr(
        "CAST(doc_id AS long)", "CAST(quality AS double) AS label"
    )
    valid_df = typed_df.where("label IN (0, 1)").join(texts_df, "doc_id", "left_semi")
    valid_df = materialize_and_cleanup(
        valid_df.selectExpr("doc_id", "int(label) AS label")
    )
    return materialize_and_cleanup(bounded_sample(valid_df, max_rows, "doc_id"))


def _extract_features(diction: Broadcast, rows: pa.RecordBatch) -> Columns:
    texts = RaggedArray.of_binary(rows["text"])
    features = compute_shape_features(texts)
    features["word_choice"] = diction.value.word_choice(texts, rows["fold"].to_numpy())
    matrix = np.column_stack(list(features.values())).astype(np.float32)
    return {
        **{name: rows[name] for name in ("doc_id", "host", "path")},
        "is_blank": features["n_words"] == 0,
        "spelling": diction.value.spelling(texts),
        "shape": RaggedArray(
            matrix.ravel(), np.arange(len(texts) + 1) * len(features)
        ).to_lists(),
    }


def _classify(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, float]:
    """Add the ``evidence`` probability, and return the positive-class base rate it assumes."""
    labelled_df = (
        features_df.where("NOT is_blank")
        .select("doc_id", "shape")
        .join(labels, "doc_id")
    )
    train_df = materialize_and_cleanup(
        labelled_df.orderBy(*labelled_df.columns).limit(max_rows)
    ).coalesce(1)
    base_rate = train_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return features_df.withColumn("evidence", lit(1.0)), 0.5

    features = array_to_vector(col("shape"))
    rf_model = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(
        train_df.withColumn("features", features)
    )
    predictions_df = rf_model.transform(features_df.withColumn("features", features))
    non_noise_probability = _sigmoid(SPELLING_PRIOR + col("spelling"))
    evidence = vector_to_array(col("probability"))[1] * non_noise_probability
    return predictions_df.withColumn("evidence", evidence), base_rate


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column, margin: float) -> Column:
    clipped = least(greatest(probability, lit(margin)), lit(1 - margin))
    return log(clipped / (1 - clipped))

"""Jobs that find similar items in ratings files by the Jaccard similarity of their user sets."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.audience import DEFAULT_JACCARD_THRESHOLD, similar_items
from tastemesh.operators.evaluation import pair_precision_recall
from tastemesh.plans.branches import run_concurrently
from tastemesh.plans.lineage import materialize, tidy
from tastemesh.schema import ITEM_PAIR
from tastemesh.sources.csv_files import USER_ITEM_CSV, read_csv, read_truth_pairs
from tastemesh.sources.sinks import write_similar_pairs
from tastemesh.sources.tables import publish_table


@tidy
def similar_items_job(
    spark: SparkSession,
    ratings: str,
    output: str,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Find item pairs with similar user sets and write them as sorted text.

    Returns the ``(item_a, item_b, jaccard)`` rows written to ``<output>/pairs``.
    """
    pairs = materialize(_find_similar_items(spark, ratings, output, threshold, strict))
    write_similar_pairs(pairs, f"{output}/pairs")
    return pairs


@tidy
def similar_items_check_job(
    spark: SparkSession,
    ratings: str,
    expected_pairs: str,
    output: str,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Measure the precision and recall of the similarity search against ground-truth pair files.

    Returns the one-row table written to ``<output>/report``.
    """
    actual_df, expected_df = run_concurrently(
        spark,
        lambda: _find_similar_items(spark, ratings, output, threshold, strict),
        lambda: read_truth_pairs(
            spark, expected_pairs, f"{output}/quarantine/pairs", strict
        ),
    )
    return publish_table(
        pair_precision_recall(actual_df, expected_df), f"{output}/report"
    )


def _find_similar_items(
    spark: SparkSession, ratings: str, output: str, threshold: float, strict: bool
) -> DataFrame:
    # Only the user and item ids are needed, so a line with an unparseable rating is still valid.
    user_items = read_csv(
        spark, ratings, USER_ITEM_CSV, f"{output}/quarantine/ratings", strict
    )
    return similar_items(user_items, threshold).select(*ITEM_PAIR, "jaccard")

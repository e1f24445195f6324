"""CSV output writers.

Each writer overwrites its output directory. Rows are globally sorted by id when the part files are
read in name order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tastemesh.schema import ITEM_PAIR, RATING_KEY
from tastemesh.sources.tables import overwrite_output

# Fields in result files are delimited by a comma and a space.
RESULT_SEPARATOR = ", "


def write_similar_pairs(pairs: DataFrame, path: str) -> None:
    """Write ``item_a, item_b, jaccard`` lines."""
    _write_sorted(
        pairs.select(*ITEM_PAIR, "jaccard"), ITEM_PAIR, path, RESULT_SEPARATOR
    )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``user_id, item_id, prediction`` lines."""
    _write_sorted(
        predictions.select(*RATING_KEY, "prediction"),
        RATING_KEY,
        path,
        RESULT_SEPARATOR,
    )


def write_pair_list(pairs: DataFrame, path: str) -> None:
    """Write ``item_a,item_b`` lines in the format expected by ``read_truth_pairs``."""
    _write_sorted(pairs.select(*ITEM_PAIR), ITEM_PAIR, path)


def write_request_pairs(requests: DataFrame, path: str) -> None:
    """Write a header and ``user_id,item_id`` lines in the format expected by ``read_requests``."""
    _write_sorted(requests.select(*RATING_KEY), RATING_KEY, path, header=True)


def _write_sorted(
    df: DataFrame,
    sort_cols: Sequence[str],
    path: str,
    separator: str = ",",
    header: bool = False,
) -> None:
    overwrite_output(df.orderBy(*sort_cols), path, "csv", sep=separator, header=header)

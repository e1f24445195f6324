"""Set similarity queries over item audiences (the sets of users who rated each item)."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import audience, lsh, lsh_tuning, rules, shelves
from tastemesh.operators.item_index import ItemIndex
from tastemesh.plans.lineage import make_unique_path, materialize, tidy
from tastemesh.queries.inputs import load_history
from tastemesh.schema import ITEM_PAIR
from tastemesh.sources import sinks
from tastemesh.sources.csv_files import SIMILAR_PAIRS_CSV, read_results
from tastemesh.sources.tables import publish_table, read_table


@tidy
def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-value MinHash signature of each item's audience."""
    return lsh.minhash_signatures(load_history(spark, data_dir))


@tidy
def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's LSH bucket and its size for each of the 20 bands."""
    return lsh.lsh_bands(minhash_signatures(spark, data_dir))


@tidy
def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate item pairs that share an LSH bucket in at least one band."""
    return lsh.lsh_candidates(minhash_signatures(spark, data_dir))


@tidy
def pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of every item pair with at least one common rater."""
    return audience.pair_jaccard(load_history(spark, data_dir))


@tidy
def listed_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of the item pairs that editors labeled as similar."""
    judged_pairs = read_table(spark, data_dir, "judged_pairs")
    return audience.listed_pair_jaccard(load_history(spark, data_dir), judged_pairs)


@tidy
def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar item pairs with MinHash LSH and verify them by exact Jaccard similarity."""
    return audience.similar_items(load_history(spark, data_dir))


@tidy
def write_similar_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the similar item pairs as sorted text files and read them back."""
    path = f"{output or make_unique_path(spark, 'export')}/pairs"
    sinks.write_similar_pairs(materialize(similar_items(spark, data_dir)), path)
    return read_results(spark, path, SIMILAR_PAIRS_CSV)


@tidy
def similar_items_exact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all item pairs with Jaccard similarity of at least 0.5 and write them to a file."""
    similar_pairs = audience.similar_items_exact(load_history(spark, data_dir))
    pairs = materialize(similar_pairs.select(*ITEM_PAIR, "jaccard"))
    sinks.write_pair_list(
        pairs, f"{output or make_unique_path(spark, 'exact-search')}/pairs"
    )
    return pairs


@tidy
def estimate_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of the editor-labeled pairs from MinHash signatures."""
    judged_pairs = read_table(spark, data_dir, "judged_pairs")
    return lsh.estimate_pair_jaccard(minhash_signatures(spark, data_dir), judged_pairs)


@tidy
def pair_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against editor labels at Jaccard thresholds from 30% to 90%."""
    judged_pairs = read_table(spark, data_dir, "judged_pairs")
    return audience.threshold_sweep(load_history(spark, data_dir), judged_pairs)


@tidy
def lsh_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candidate count and recall of five band configurations, for LSH tuning."""
    return lsh_tuning.lsh_band_sweep(load_history(spark, data_dir))


@tidy
def lsh_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and theoretical LSH recall at each similarity level."""
    return lsh_tuning.lsh_recall_curve(load_history(spark, data_dir))


@tidy
def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten neighbors by Jaccard similarity, for "more like this" lists."""
    return shelves.top_similar_items(load_history(spark, data_dir))


@tidy
def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated nearly the same items, such as duplicate accounts."""
    return audience.similar_users(load_history(spark, data_dir))


@tidy
def identical_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items with identical rater sets, which is more compact than listing all their pairs."""
    return audience.identical_audiences(load_history(spark, data_dir))


@tidy
def similar_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the item similarity graph, such as a series and its sequels."""
    return audience.similar_item_clusters(load_history(spark, data_dir))


@tidy
def match_new_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match new items in the event feed against an index of the history, building it if missing."""
    index = ItemIndex(spark, f"{output or make_unique_path(spark, 'matching')}/index")
    index.add(0, load_history(spark, data_dir))
    events = read_table(spark, data_dir, "rating_events")
    return index.match_new_items(events.where("NOT withdrawn"))


@tidy
def association_rules_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine and publish association rules with one or two antecedent items and one consequent."""
    mined_rules = rules.association_rules(load_history(spark, data_dir))
    return publish_table(
        mined_rules, f"{output or make_unique_path(spark, 'associations')}/rules"
    )

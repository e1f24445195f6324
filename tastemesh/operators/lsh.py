"""MinHash LSH over item audiences: signatures, buckets and candidate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from tastemesh.functions.minhash import (
    DEFAULT_BANDING,
    DEFAULT_HASHES,
    Banding,
    HashFamily,
    estimate_jaccard,
)
from tastemesh.operators.ratings import normalize_pairs, drop_null_ids
from tastemesh.plans.copies import (
    expand_dense_links,
    ungroup_small_groups,
    select_leaders,
    build_self_links,
    with_group_leaders,
)
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import aggregate_pairs, join_both_ids
from tastemesh.plans.skew import (
    SkewedKey,
    repartition_salted,
    explode_salts,
    with_group_aggregates,
)
from tastemesh.schema import ITEM_PAIR, ITEMS, RATING_KEY

SIGNATURE_SCHEMA = "item_id bigint, signature array<bigint>"


def minhash_signatures(df: DataFrame, hashes: HashFamily = DEFAULT_HASHES) -> DataFrame:
    """Compute ``(item_id, signature)`` over each item's raters, from batch or streaming input."""
    pairs = drop_null_ids(df).select(*RATING_KEY)
    if not pairs.isStreaming:
        pairs = repartition_salted(pairs, "item_id")
    return pairs.groupBy("item_id").agg(hashes.signature("user_id").alias("signature"))


def lsh_bands(signatures: DataFrame, banding: Banding = DEFAULT_BANDING) -> DataFrame:
    """Return each item's bucket in each band as ``(item_id, band, band_key, bucket_size)``."""
    bands = with_bands(materialize(signatures), banding).drop("signature")
    bucket_key = SkewedKey.measure(bands, "band", "band_key")
    return with_group_aggregates(bands, bucket_key, bucket_size=count("*"))


def lsh_candidates(
    signatures: DataFrame, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return ``(item_a, item_b, n_bands)`` for every pair that shares a bucket of any size."""
    signatures_by_id = materialize(signatures).withColumnRenamed("item_id", "id")
    grouped = materialize(
        ungroup_small_groups(with_group_leaders(signatures_by_id, "signature"))
    )
    between_groups = aggregate_pairs(
        bucket_entries(with_bands(select_leaders(grouped), banding), "n_copies").drop(
            "band"
        ),
        [count("*").cast("int").alias("n_bands")],
        carry=["n_copies_a", "n_copies_b"],
    )
    links = between_groups.unionByName(
        build_self_links(grouped, lit(banding.n_bands).alias("n_bands"))
    )
    return expand_dense_links(links, grouped).withColumnsRenamed(ITEMS.pair_names)


def with_bands(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Explode each row into one row per ``band`` of its ``signature``, adding the ``band_key``."""
    banded = signatures.withColumn("band", explode_salts(banding.n_bands))
    return banded.withColumn("band_key", banding.band_key("signature", col("band")))


def with_buckets(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Apply ``with_bands`` and hash band and key into a ``bucket``. Rare collisions can occur."""
    hashed = with_bands(signatures, banding).withColumn(
        "bucket", xxhash64("band", "band_key")
    )
    return hashed.drop("signature", "band", "band_key")


def bucket_entries(banded: DataFrame, *columns: str) -> DataFrame:
    """Convert ``with_bands`` rows to ``(id, band, token)`` entries, dropping singleton buckets."""
    entries = banded.selectExpr(
        "id", "band", "band || string(band_key) AS token", *columns
    )
    shared_entries = with_group_aggregates(entries, "token", n_ids=count("*")).where(
        "n_ids > 1"
    )
    return materialize(shared_entries.drop("n_ids"))


def estimate_pair_jaccard(signatures: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, estimate)`` for the given pairs where both have a signature."""
    normalized_pairs = normalize_pairs(pairs).toDF("id_a", "id_b")
    signature_pairs = join_both_ids(
        normalized_pairs, materialize(signatures).withColumnRenamed("item_id", "id")
    )
    estimate = estimate_jaccard("signature_a", "signature_b").alias("estimate")
    return signature_pairs.withColumnsRenamed(ITEMS.pair_names).select(
        *ITEM_PAIR, estimate
    )

"""A persistent MinHash index of item audiences, for similarity search on a subset of items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.minhash import DEFAULT_BANDING, Banding, merge_signatures
from tastemesh.operators.audience import DEFAULT_JACCARD_THRESHOLD
from tastemesh.operators.lsh import SIGNATURE_SCHEMA, minhash_signatures, with_buckets
from tastemesh.operators.ratings import interactions
from tastemesh.operators.set_join import SetFamily
from tastemesh.plans.branches import run_concurrently
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import salted_lookup_join
from tastemesh.schema import ITEM_PAIR, ITEMS, RATING_KEY, REQUEST_SCHEMA
from tastemesh.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class ItemIndex:
    """Stores the signature and raters of each indexed item.

    A search filters the catalog to the items that share an LSH bucket with a query item, then joins
    the query items to those candidates. It must use the ``banding`` that the index was built with.
    """

    spark: SparkSession
    path: str
    banding: Banding = DEFAULT_BANDING

    @property
    def _signatures(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/signatures", SIGNATURE_SCHEMA, ["item_id"]
        )

    @property
    def _raters(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/raters", REQUEST_SCHEMA, ["item_id", "user_id"]
        )

    def add(self, version: int, df: DataFrame) -> None:
        """Upsert ``(user_id, item_id)`` rows as ``version``. Re-adding a version is a no-op."""
        existing_raters = self._raters.read(wanted=df)
        new_raters = interactions(df).join(existing_raters, RATING_KEY, "left_anti")
        existing_signatures = self._signatures.read(wanted=df).withColumnRenamed(
            "signature", "known"
        )
        signatures = (
            minhash_signatures(df, self.banding.hashes)
            .join(existing_signatures, "item_id", "left")
            .select(
                "item_id", merge_signatures("signature", "known").alias("signature")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self._raters.upsert(version, new_raters),
            lambda: self._signatures.upsert(version, signatures),
        )

    def match_new_items(
        self, df: DataFrame, threshold: float = DEFAULT_JACCARD_THRESHOLD
    ) -> DataFrame:
        """Return ``(new_item_id, known_item_id, jaccard)`` for the unindexed items in ``df``."""
        known_ids = self._signatures.read(wanted=df).select("item_id")
        new_interactions = materialize(
            salted_lookup_join(interactions(df), known_ids, "item_id", "left_anti")
        )
        signatures = materialize(
            minhash_signatures(new_interactions, self.banding.hashes)
        )
        family = SetFamily.of(
            self._raters_near(signatures).unionByName(new_interactions), ITEMS
        )
        new_ids = signatures.selectExpr("item_id AS id")
        new_sets, known_sets = (
            family.sets.join(new_ids, "id", how) for how in ("left_semi", "left_anti")
        )
        matches = family.exact_pairs_between(new_sets, known_sets, threshold)
        return matches.selectExpr(
            "id_a AS new_item_id", "id_b AS known_item_id", "jaccard"
        )

    def pairs_of(
        self, items: DataFrame, threshold: float = DEFAULT_JACCARD_THRESHOLD
    ) -> DataFrame:
        """Return ``(item_a, item_b, jaccard)`` for similar pairs involving any of ``items``.

        ``items`` must not contain duplicates.
        """
        family = SetFamily.of(self._raters_around(items), ITEMS)
        return family.exact_pairs_of(items, threshold).select(*ITEM_PAIR, "jaccard")

    def _raters_around(self, items: DataFrame) -> DataFrame:
        """Return ``_raters_near`` for indexed ``items``, or all raters if they cover the index."""
        if self._signatures.read().join(items, "item_id", "left_anti").isEmpty():
            return self._raters.read()
        signatures = self._signatures.read(wanted=items).join(
            items, "item_id", "left_semi"
        )
        return self._raters_near(signatures)

    def _raters_near(self, signatures: DataFrame) -> DataFrame:
        """Return the raters of indexed items that share a bucket with any of the signatures."""
        query_buckets = (
            with_buckets(signatures, self.banding).select("bucket").distinct()
        )
        index_buckets = with_buckets(self._signatures.read(), self.banding)
        candidates = salted_lookup_join(
            index_buckets, query_buckets, "bucket", "left_semi"
        )
        candidate_ids = materialize(candidates.select("item_id").distinct())
        return salted_lookup_join(
            self._raters.read(wanted=candidate_ids),
            candidate_ids,
            "item_id",
            "left_semi",
        )

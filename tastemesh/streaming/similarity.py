"""Streaming jobs that incrementally update the item similarity search as ratings arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastemesh.functions.minhash import DEFAULT_HASHES, HashFamily
from tastemesh.operators.audience import DEFAULT_JACCARD_THRESHOLD
from tastemesh.operators.item_index import ItemIndex
from tastemesh.operators.lsh import SIGNATURE_SCHEMA, minhash_signatures
from tastemesh.operators.ratings import drop_null_ids
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import salted_lookup_join
from tastemesh.schema import ITEM_PAIR, RATING_KEY
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.streaming.job import StreamingJob


@dataclass(frozen=True)
class SignaturesJob(StreamingJob):
    """Update each item's MinHash ``signature`` from ratings. State holds one signature per item."""

    hashes: HashFamily = DEFAULT_HASHES

    @property
    def _signatures(self) -> KeyedTable:
        return self._table("signatures", SIGNATURE_SCHEMA, ["item_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return minhash_signatures(stream, self.hashes)

    def commit(self, version: int, batch: DataFrame) -> None:
        self._signatures.upsert(version, batch)

    def result(self) -> DataFrame:
        return self._signatures.read()


@dataclass(frozen=True)
class SimilarItemsJob(StreamingJob):
    """Maintain the currently similar ``(item_a, item_b, jaccard)`` pairs from a ratings stream.

    A pair's similarity changes only when one of its items gains a rater. Each batch therefore
    recomputes the pairs for its own items and deletes any of their pairs that no longer match.
    """

    threshold: float = DEFAULT_JACCARD_THRESHOLD

    @property
    def _pairs(self) -> KeyedTable:
        return self._table(
            "pairs", "item_a bigint, item_b bigint, jaccard double", ITEM_PAIR
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return drop_null_ids(stream).select(*RATING_KEY)

    def commit(self, version: int, batch: DataFrame) -> None:
        index = ItemIndex(self.spark, f"{self.path}/index")
        index.add(version, batch)
        batch_items = materialize(batch.select("item_id").distinct())
        similar = materialize(index.pairs_of(batch_items, self.threshold))
        existing = self._pairs.read().select(*ITEM_PAIR)
        matched_a, matched_b = (
            salted_lookup_join(existing, batch_items.toDF(key), key, "left_semi")
            for key in ITEM_PAIR
        )
        stale = (
            matched_a.unionByName(matched_b)
            .distinct()
            .join(similar, ITEM_PAIR, "left_anti")
        )
        self._pairs.upsert(version, similar, deleted=stale)

    def result(self) -> DataFrame:
        return self._pairs.read()

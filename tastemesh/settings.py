"""Session settings that control partitioning and task sizing."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the Spark session's configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.tastemesh.hotKeyRows", 50_000)

# Inputs of at most this many bytes on disk may be broadcast, and skip hot key detection.
SMALL_INPUT_BYTES = IntSetting("spark.tastemesh.smallInputBytes", 8 * 1024 * 1024)

# Maximum number of pairs that one task unpacks and aggregates, memory permitting.
PAIRS_PER_TASK = IntSetting("spark.tastemesh.pairsPerTask", 4_000_000)

# Pair generation uses packed tiles when the input entries exceed this many bytes on disk.
PACKED_INPUT_BYTES = IntSetting("spark.tastemesh.packedInputBytes", 1024 * 1024)

# Target entries per block. A packed tile holds two blocks, restricted to the tokens they share.
ENTRIES_PER_BLOCK = IntSetting("spark.tastemesh.entriesPerBlock", 3_000_000)

# Batch size for pairs and votes that are shuffled as individual rows (about 15 bytes each).
PAIRS_PER_WAVE = IntSetting("spark.tastemesh.pairsPerWave", 600_000_000)

# Unused shuffle files are cleaned up after any intermediate table that takes this long to compute.
LONG_QUERY_SECONDS = IntSetting("spark.tastemesh.longQuerySeconds", 8)

# LSH buckets with more distinct sets than this use the exact prefix-filter join. Sets that share
# a token with this many others are counted by equivalence class.
CROWDED_BUCKET = IntSetting("spark.tastemesh.crowdedBucket", 256)

# Target classes per bitmap when the LSH reports count the items of highly active users.
CLASSES_PER_BITMAP = IntSetting("spark.tastemesh.classesPerBitmap", 8192)

# Target ratings per matrix factorization block. Users with more ratings are split across blocks.
RATINGS_PER_TASK = IntSetting("spark.tastemesh.ratingsPerTask", 1_000_000)

# Matrix factorization materializes its result once its iterations have processed this many
# ratings in total. Its shuffled messages stay on disk until then.
RATINGS_PER_QUERY = IntSetting("spark.tastemesh.ratingsPerQuery", 100_000_000)

# Number of vectors per cell in the nearest-neighbor search.
VECTORS_PER_CELL = IntSetting("spark.tastemesh.vectorsPerCell", 512)

# Target size in bytes of each bucket directory in a keyed table snapshot.
BYTES_PER_BUCKET = IntSetting("spark.tastemesh.bytesPerBucket", 128 * 1024 * 1024)

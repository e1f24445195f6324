"""Input size estimates and task counts for Spark stages."""

import math

from pyspark.sql import DataFrame, SparkSession

from tastemesh.plans.lineage import scala_seq_to_list
from tastemesh.settings import PAIRS_PER_TASK, SMALL_INPUT_BYTES

# A pair uses up to 400 bytes in hash tables, and Spark gives those about half of the heap.
HEAP_BYTES_PER_PAIR = 800

# Fewer pairs than this do not justify the overhead of a separate task.
MIN_PAIRS_PER_TASK = 500_000

# Beyond this many tasks in a stage, tasks grow and spill instead.
MAX_TASKS = 200_000

# The size that Spark reports for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the stored size of all source tables, or ``None`` if unknown. Runs no Spark job."""
    leaves = scala_seq_to_list(df._jdf.queryExecution().optimizedPlan().collectLeaves())
    total = sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves)
    return total if total < UNKNOWN_BYTES else None


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input size is known to be at most ``SMALL_INPUT_BYTES``."""
    size = get_input_bytes(df)
    return size is not None and size <= SMALL_INPUT_BYTES.get(df.sparkSession)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core if the inputs are small, to avoid writing tiny files."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(n_cores) if is_small(df) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that expands its input and must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_pairs_per_task(spark: SparkSession) -> int:
    """Return how many pairs one task may aggregate: ``PAIRS_PER_TASK``, capped by its heap."""
    return min(
        PAIRS_PER_TASK.get(spark), _get_heap_per_task(spark) // HEAP_BYTES_PER_PAIR
    )


def task_count(spark: SparkSession, n_pairs: float) -> int:
    """Return the number of tasks needed to fit ``n_pairs`` in memory and keep all cores busy."""
    tasks_for_memory = n_pairs / get_max_pairs_per_task(spark)
    tasks_for_parallelism = min(
        n_pairs / MIN_PAIRS_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )
    return min(math.ceil(max(tasks_for_memory, tasks_for_parallelism, 1)), MAX_TASKS)


def _get_heap_per_task(spark: SparkSession) -> int:
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return spark._jvm.Runtime.getRuntime().maxMemory() // sc.defaultParallelism
    heap_bytes = sc._jsc.getConf().getSizeAsBytes("spark.executor.memory", "1g")
    return heap_bytes // int(spark.conf.get("spark.executor.cores", "1"))

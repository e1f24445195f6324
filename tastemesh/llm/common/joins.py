"""Join helpers that avoid shuffling text columns and split skewed groups across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tastemesh.llm.common.positions import has_positions, join_in_place
from tastemesh.plans.lineage import is_materialized, materialize
from tastemesh.plans.sizing import coalesce_if_small, is_small
from tastemesh.plans.skew import explode_salts, join_stored, hash_salt

# Maximum number of 64-bit words in the prefilter bitmap, which limits its broadcast size.
SCREEN_WORDS = 1 << 20

# At this many keys per word, the bitmap has a false positive rate of 3%.
MAX_KEYS_PER_WORD = 2

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files afterwards."""
    if is_materialized(df):
        return df
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(coalesce_if_small(df))
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are small enough."""
    return broadcast(stored_df) if is_small(stored_df) else stored_df


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Approximately semi join ``rows`` on the columns of ``keys``, without shuffling ``rows``.

    The result holds every matching row and may include false positives. ``left_anti`` returns
    the complement, in which no row matches. Small key tables are broadcast directly. Larger ones
    are hashed into a bitmap whose false positive rate grows with the number of keys, so an exact
    join must follow. If the keys would saturate the bitmap and ``rows`` is read directly from
    Parquet files, rows are selected by file position instead.
    """
    if _needs_positions(rows, keys):
        return join_in_place(rows, keys, how)
    if is_small(keys):
        conditions = [
            col(f"rows.{name}") == col(f"screen.{name}") for name in keys.columns
        ]
        return rows.alias("rows").join(broadcast(keys.alias("screen")), conditions, how)

    def hash_to_word_and_bit(columns: list[Column]) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        shift = shiftrightunsigned(key_hash, 58).cast("int")
        bit = call_function("shiftleft", lit(1).cast("long"), shift)
        return pmod(key_hash, lit(SCREEN_WORDS)), bit

    word, bit = hash_to_word_and_bit([col(name) for name in keys.columns])
    bitmap = coalesce_if_small(
        keys.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    )
    word, bit = hash_to_word_and_bit(
        [col(f"rows.{name}").cast(dtype) for name, dtype in keys.dtypes]
    )
    is_bit_set = (col("screen.word") == word) & (
        col("screen.bits").bitwiseAND(bit) != 0
    )
    return rows.alias("rows").join(broadcast(bitmap.alias("screen")), is_bit_set, how)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on the columns of ``keys``, shuffling only the rows that may match."""
    keys = materialize_and_cleanup(keys)
    if _needs_positions(rows, keys):
        return join_in_place(rows, keys, "left_anti")
    unmatched = prefilter_by_keys(rows, keys, "left_anti")
    if is_small(keys):
        return unmatched
    return unmatched.unionByName(
        prefilter_by_keys(rows, keys).join(keys, keys.columns, "left_anti")
    )


def _needs_positions(rows: DataFrame, keys: DataFrame) -> bool:
    is_eligible = not is_small(keys) and has_positions(rows)
    return is_eligible and keys.count() > MAX_KEYS_PER_WORD * SCREEN_WORDS


def tiles(
    probes: DataFrame, members: DataFrame, group: str, id_columns: list[str], side: int
) -> DataFrame:
    """Salt and replicate rows so each probe-member pair in a group shares exactly one cell.

    Both DataFrames must have the same columns, including ``group`` and the group sizes
    ``n_probes`` and ``n_members``. These three are replaced by ``cell`` and ``is_probe``. Rows are
    salted by a hash of ``id_columns``, so a cell holds at most about ``side`` rows of each input.
    """
    n_probe_salts, n_member_salts = (
        ceil(col(size) / side) for size in ("n_probes", "n_members")
    )
    salted_probes = probes.withColumns(
        {
            "row": hash_salt(n_probe_salts, *id_columns),
            "column": explode_salts(n_member_salts),
        }
    )
    salted_members = members.withColumns(
        {
            "row": explode_salts(n_probe_salts),
            "column": hash_salt(n_member_salts, *id_columns),
        }
    )
    return (
        salted_probes.withColumn("is_probe", lit(True))
        .unionByName(salted_members.withColumn("is_probe", lit(False)))
        .withColumn("cell", xxhash64(group, "row", "column"))
        .drop(group, "n_probes", "n_members", "row", "column")
    )


def count_and_tile_groups(
    probes: DataFrame, members: DataFrame, group: str, id_columns: list[str], side: int
) -> DataFrame:
    """Compute group sizes and apply ``tiles``. Both inputs are read more than once.

    Groups with no probes or no members are dropped. Columns missing from either input are filled
    with nulls.
    """
    probes, members = (
        df.unionByName(other_df.limit(0), allowMissingColumns=True)
        for df, other_df in ((probes, members), (members, probes))
    )
    tagged_keys = probes.selectExpr(group, "true AS is_probe").union(
        members.selectExpr(group, "false")
    )
    group_sizes = materialize_and_cleanup(
        tagged_keys.groupBy(group)
        .agg(
            expr("count_if(is_probe) n_probes"),
            expr("count_if(NOT is_probe) n_members"),
        )
        .where("n_probes > 0 AND n_members > 0")
    )
    inputs_with_sizes = (
        join_stored(df, group_sizes, [group]) for df in (probes, members)
    )
    return tiles(*inputs_with_sizes, group, id_columns, side)


def bounded_sample(rows: DataFrame, limit: int, *id_columns: str) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered by hash regardless of partitioning.

    Rows are filtered within their partitions first, so only about ``2 * limit`` reach the sort.
    """
    unit_hash = xxhash64(lit("sample"), *id_columns) / 2.0**64 + 0.5
    fraction = 2 * limit / max(rows.count(), 1)
    return (
        rows.where(unit_hash <= fraction).orderBy(unit_hash, *rows.columns).limit(limit)
    )

"""A top-k join on the dot product that does not compare every query with every target.

Targets are partitioned into cells of nearby vectors. Each query first probes the cells that are
most likely to contain its top k. Its k-th best score there becomes a threshold (``floor``), and it
then probes only the cells whose bounding box allows a higher score: the most promising ones first,
in rounds that raise the threshold. The result is exact, apart from ties at the threshold. Pruning
works well for the few dimensions of a factor model and degrades in high dimensions.

Neighboring cells form a *region*. In each round, a query's probes of one region are combined into
a single row, a *probe group*, and only the top targets of the whole group are returned.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sqrt,
    when,
    xxhash64,
)

from tastemesh.functions import cells
from tastemesh.functions.vectors import dot
from tastemesh.plans.branches import run_concurrently
from tastemesh.plans.lineage import materialize, release_tables, tidy
from tastemesh.plans.ranking import top_k
from tastemesh.plans.sizing import get_shuffle_partitions
from tastemesh.plans.skew import explode_salts, salted_lookup_join, hash_salt
from tastemesh.settings import VECTORS_PER_CELL
from tastemesh.shipping import ship_package
from tastemesh.sources.tables import create_empty_table

SCORE_SCHEMA = "query_id bigint, target_id bigint, score double"

# Limits on what is collected and broadcast: 2**MAX_DEPTH cells, and the sample used to fit them.
MAX_DEPTH = 14
SAMPLE_PER_CELL = 16

# A cell larger than this multiple of the target cell size is salted into pieces of that size.
CELLS_PER_PIECE = 4

# A new probe round starts after each of these cell counts, provided many more cells remain.
WAVE_STARTS = (4, 64, 1024)

CELLS_PER_REGION = 32

# Large enough that a task's probe groups outnumber the targets replicated for them.
TRIPS_PER_TASK = 32_768
TRIPS_PER_STEP = 4096
SCORES_PER_STEP = 1_000_000

# The highest-norm targets can win for any query direction, so they get a cell that all queries probe.
LONGEST_CELL = -1

# A cell is probed only if it can beat the threshold by more than floating-point error.
MARGIN = 1e-12


def top_dot_products(
    queries: DataFrame, targets: DataFrame, n_dims: int, k: int, excluded: DataFrame
) -> DataFrame:
    """Return each query's top ``k`` targets by dot product as ``(query_id, target_id, score, rank)``.

    Args:
        queries: ``query_id`` and ``vector``.
        targets: ``target_id`` and ``vector``.
        n_dims: The number of vector dimensions.
        k: Targets per query.
        excluded: The ``(query_id, target_id)`` pairs that must not be returned.
    """
    spark = queries.sparkSession
    ship_package(spark)
    targets = targets.withColumns(
        {"length": sqrt(dot("vector", "vector", n_dims)), "hash": xxhash64("target_id")}
    )
    splits, norm_threshold = _fit_cell_tree(targets, n_dims)
    assigned_cell = _assign_cell(splits, n_dims)
    cell = when(col("length") > norm_threshold, LONGEST_CELL).otherwise(assigned_cell)
    indexed_targets = materialize(
        targets.select("target_id", "vector", "length", cell.alias("cell"))
    )
    n_pieces = ceil(count("*") / (CELLS_PER_PIECE * VECTORS_PER_CELL.get(spark)))
    piece_counts = broadcast(
        materialize(indexed_targets.groupBy("cell").agg(n_pieces.alias("n_pieces")))
    )
    indexed_targets = indexed_targets.join(piece_counts, "cell").withColumn(
        "piece", hash_salt(col("n_pieces"), "target_id")
    )
    levels, exclusions = run_concurrently(
        spark,
        lambda: _compute_bounding_boxes(indexed_targets, len(splits), n_dims),
        lambda: materialize(
            salted_lookup_join(
                excluded,
                indexed_targets.select("target_id", "cell", "piece"),
                "target_id",
            )
            .groupBy("query_id", _region_id(), "piece")
            .agg(collect_list("target_id").alias("barred"))
        ),
    )

    def select_top_k(scores: DataFrame) -> DataFrame:
        return top_k(scores, ["query_id"], [desc("score"), "target_id"], k)

    @tidy
    def update_top_k(results: DataFrame, visits: DataFrame) -> DataFrame:
        visits = visits.join(piece_counts, "cell").withColumn(
            "piece", explode_salts(col("n_pieces"))
        )
        if (
            scores := _score_visits(visits, indexed_targets, exclusions, n_dims, k)
        ) is None:
            return results
        return materialize(select_top_k(results.drop("rank").unionByName(scores)))

    assigned_queries = materialize(
        queries.withColumn("hash", xxhash64("query_id")).select(
            "query_id",
            "vector",
            lit(-math.inf).alias("floor"),
            assigned_cell.alias("cell"),
        )
    )
    initial_cells = explode(array("cell", lit(LONGEST_CELL)))
    empty_results = select_top_k(create_empty_table(spark, SCORE_SCHEMA))
    results = update_top_k(
        empty_results, assigned_queries.withColumn("cell", initial_cells)
    )

    round_starts = [start for start in WAVE_STARTS if 4 * start < 2 ** len(splits)]
    for rank_range in pairwise([0, *round_starts, math.inf]):
        thresholds = results.where(col("rank") == k).select("query_id", "score")
        bounded_queries = assigned_queries.join(
            thresholds, "query_id", "left"
        ).withColumn("floor", greatest("floor", col("score") + MARGIN))
        previous, results = results, update_top_k(
            results,
            _route_to_candidate_cells(bounded_queries, levels, n_dims, *rank_range),
        )
        if results is previous:
            break
        release_tables(previous)
    return results


def _fit_cell_tree(targets: DataFrame, n_dims: int) -> tuple[list[cells.Split], float]:
    """Return the cell tree's splits and the norm above which a target goes to ``LONGEST_CELL``."""
    spark = targets.sparkSession
    cell_size = VECTORS_PER_CELL.get(spark)
    n_targets = max(targets.count(), 1)
    depth = min(max(math.ceil(math.log2(n_targets / cell_size)), 0), MAX_DEPTH)
    n_sampled = SAMPLE_PER_CELL << depth
    sample_df = targets.sample(min(n_sampled / n_targets, 1.0), seed=0).limit(
        2 * n_sampled
    )
    norm_cutoff_df = (
        targets.orderBy(desc("length")).limit(cell_size).agg(F.min("length"))
    )
    sample, (norm_cutoff,) = run_concurrently(
        spark, sample_df.toArrow, norm_cutoff_df.first
    )
    points = cells.positions(
        cells.to_matrix(sample["vector"], n_dims), sample["hash"].to_numpy()
    )
    return cells.fit_splits(points, depth), (norm_cutoff or 0.0) + MARGIN


def _assign_cell(splits: list[cells.Split], n_dims: int) -> Column:
    @arrow_udf("int")
    def get_cell_ids(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        points = cells.positions(cells.to_matrix(vectors, n_dims), hashes.to_numpy())
        return pa.array(cells.assign_cells(points, splits), pa.int32())

    return get_cell_ids("vector", "hash")


def _compute_bounding_boxes(
    placed: DataFrame, depth: int, n_dims: int
) -> list[cells.Boxes]:
    axes = [col("vector")[axis].cast("double") for axis in range(n_dims)]
    cell_bounds = (
        placed.where(col("cell") != LONGEST_CELL)
        .groupBy("cell")
        .agg(array(*map(F.min, axes), *map(F.max, axes), F.max("length")).alias("box"))
        .toArrow()
    )
    boxes = np.full((2**depth, 2 * n_dims + 1), np.nan)
    boxes[cell_bounds["cell"].to_numpy()] = cells.to_matrix(
        cell_bounds["box"], 2 * n_dims + 1
    )
    return cells.compute_bounding_boxes(
        cells.Boxes(boxes[:, :n_dims], boxes[:, n_dims:-1], boxes[:, -1])
    )


def _route_to_candidate_cells(
    queries: DataFrame,
    levels: list[cells.Boxes],
    n_dims: int,
    start_rank: int,
    stop_rank: float,
) -> DataFrame:
    """Route each query to a rank range of the cells that may beat its threshold, except its own."""
    chunk_size = max(SCORES_PER_STEP >> len(levels), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                vectors = cells.to_matrix(chunk["vector"], n_dims)
                thresholds = chunk["floor"].to_numpy()
                row, cell = cells.find_candidate_cells(vectors, thresholds, levels)
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                mask = (
                    (start_rank <= rank)
                    & (rank < stop_rank)
                    & (cell != chunk["cell"].to_numpy()[row])
                )
                probes = chunk.drop_columns("cell").take(row[mask])
                yield probes.append_column("cell", pa.array(cell[mask], pa.int32()))

    queries = queries.select("query_id", "vector", "floor", "cell")
    return queries.mapInArrow(route, queries.schema)


def _region_id() -> Column:
    return floor(col("cell") / CELLS_PER_REGION).cast("int").alias("region")


def _group_probes_by_region(visits: DataFrame) -> DataFrame:
    """Collect the ``cells`` a query probes into one row per region and piece, within each batch."""
    key = ["query_id", "region", "piece"]

    def group_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in key])
            order = np.lexsort(keys)
            starts = np.flatnonzero(
                np.append(True, np.diff(keys[:, order]).any(axis=0))
            )
            offsets = pa.array(np.append(starts, len(batch)), pa.int32())
            probed_cells = pa.ListArray.from_arrays(offsets, batch["cell"].take(order))
            yield batch.drop_columns("cell").take(order[starts]).append_column(
                "cells", probed_cells
            )

    visits = visits.select("query_id", "vector", "floor", _region_id(), "piece", "cell")
    schema = visits.withColumn("cells", array("cell")).drop("cell").schema
    return visits.mapInArrow(group_probes, schema)


def _score_visits(
    visits: DataFrame, placed: DataFrame, barred: DataFrame, n_dims: int, k: int
) -> DataFrame | None:
    """Return each probe group's top scores, or ``None`` without probes. Hot regions are salted."""

    def score_cogroup(probe_table: pa.Table, target_table: pa.Table) -> pa.Table:
        target_table = target_table.sort_by("target_id")
        ids = target_table["target_id"].to_numpy()
        target_cells = target_table["cell"].to_numpy()
        targets = cells.to_matrix(target_table["vector"], n_dims)
        names = ["query_id", "target_id", "score"]
        results = [pa.table([ids[:0], ids[:0], np.empty(0)], names)]
        for batch in probe_table.to_batches(TRIPS_PER_STEP):
            queries = cells.to_matrix(batch["vector"], n_dims)
            thresholds = batch["floor"].to_numpy()
            excluded_rows, excluded_ids = cells.explode_lists(batch["barred"])
            row, column = cells.top_k_per_block(
                queries,
                thresholds,
                targets,
                cells.iter_score_blocks(
                    *cells.explode_lists(batch["cells"]), target_cells, SCORES_PER_STEP
                ),
                (excluded_rows, np.searchsorted(ids, excluded_ids)),
                k,
            )
            # Rescore, as the matrix product may give equal vectors scores that differ in the last bit.
            scores = (queries[row] * targets[column]).sum(axis=1)
            order = np.lexsort((column, -scores, row))
            top = order[
                np.arange(len(row)) - np.searchsorted(row[order], row[order]) < k
            ]
            arrays = [batch["query_id"].take(row[top]), ids[column[top]], scores[top]]
            results.append(pa.table(arrays, names))
        return pa.concat_tables(results)

    probe_groups = materialize(_group_probes_by_region(visits))
    n_parts = col("n_parts")
    if probe_groups.isEmpty():
        return None
    salt_counts = broadcast(
        probe_groups.groupBy("region", "piece").agg(
            ceil(count("*") / TRIPS_PER_TASK).alias("n_parts")
        )
    )
    salted_probes = (
        probe_groups.join(barred, ["query_id", "region", "piece"], "left")
        .join(salt_counts, ["region", "piece"])
        .withColumn("part", hash_salt(n_parts, "query_id"))
    )
    probe_key = ["region", "piece", "part"]
    target_key = ["home", "home_piece", "copy"]
    probed_targets = placed.select("*", _region_id()).join(
        salt_counts, ["region", "piece"]
    )
    columns = ["cell", "target_id", "vector"]
    salted_targets = probed_targets.withColumn("part", explode_salts(n_parts)).select(
        *probe_key, *columns
    )
    n_partitions = get_shuffle_partitions(visits.sparkSession)
    return (
        salted_probes.repartition(n_partitions, *probe_key)
        .groupBy(*probe_key)
        .cogroup(
            salted_targets.toDF(*target_key, *columns)
            .repartition(n_partitions, *target_key)
            .groupBy(*target_key)
        )
        .applyInArrow(score_cogroup, SCORE_SCHEMA)
    )

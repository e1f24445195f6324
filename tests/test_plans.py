"""Tests that skew-resistant plans match their naive equivalents and keep partitions balanced."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tastemesh import settings
from tastemesh.plans import copies, lineage, nearest, pairing, ranking, skew, tiling
from tastemesh.plans.branches import run_concurrently
from tastemesh.plans.components import connected_components
from tastemesh.plans.nearest import top_dot_products
from tastemesh.sources.tables import create_empty_table
from tests.support import assert_same_rows, collect_by_key, collect_rows


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a 3,000-row DataFrame in which two thirds of the rows have key 0."""
    df = strained.range(3000).selectExpr(
        "if(id % 3 > 0, 0, id % 300) AS key", "id AS value"
    )
    return lineage.materialize(df)


def largest_partition_share(df):
    sizes = Counter(row[0] for row in collect_rows(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(strained, skewed, how):
    lookup = strained.range(0, 200, 2).selectExpr("id AS key", "id + 1 AS label")
    expected = collect_rows(skewed.join(lookup, "key", how))
    assert_same_rows(
        collect_rows(skew.salted_lookup_join(skewed, lookup, "key", how)), expected
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(strained, skewed):
    lookup = strained.range(300).selectExpr("id AS key")
    assert largest_partition_share(skewed.join(lookup, "key")) > 0.66
    assert (
        largest_partition_share(skew.salted_lookup_join(skewed, lookup, "key")) < 0.55
    )


def test_group_aggregates_and_row_numbers_match_window_functions(skewed):
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(desc("value")))
    expected = skewed.withColumns(
        {"total": F.sum("value").over(window), "n": row_number}
    )
    with_totals = skew.with_group_aggregates(skewed, "key", total=F.sum("value"))
    numbered = ranking.row_numbers(with_totals, "key", [desc("value")], "n")
    assert_same_rows(collect_rows(numbered), collect_rows(expected))


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_final_plan(ranking.top_k(skewed, ["key"], ["value"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@pytest.mark.parametrize("small_side", [None, "left", "right"])
def test_fan_out_matches_plain_join_and_balances_output(
    skewed, small_side, monkeypatch
):
    sides = {
        "left": skewed.where("value % 10 = 1"),
        "right": skewed.where("value % 50 < 2").toDF("key", "other"),
    }
    monkeypatch.setattr(skew, "is_small", lambda df: df is sides.get(small_side))
    joined = skew.fan_out(sides["left"], sides["right"], "key")
    assert sorted(collect_rows(joined)) == sorted(
        collect_rows(sides["left"].join(sides["right"], "key"))
    )
    assert largest_partition_share(joined) < 0.55


@pytest.mark.parametrize("pairs_per_tile", [10**6, 200, 25, 4])
def test_pair_aggregates_are_independent_of_tile_size(spark, pairs_per_tile):
    """At 25 pairs per tile, the tokens shared by ids 0 and 1 exceed one tile. At 4, grids are used."""
    rng = random.Random(1)
    groups = {
        token: [0, 1, *rng.sample(range(2, 30), token % 5)] for token in range(40)
    }
    groups[99] = list(range(30))
    rows = [
        (entity_id, token, rng.random() < 0.4)
        for token in groups
        for entity_id in groups[token]
    ]
    expected = Counter(
        (a, b)
        for (a, token_a, passive_a), (b, token_b, passive_b) in combinations(
            sorted(rows), 2
        )
        if token_a == token_b and not (passive_a and passive_b)
    )
    session = spark.newSession()
    session.conf.set(settings.PAIRS_PER_TASK.key, pairs_per_tile)
    session.conf.set(settings.HOT_KEY_ROWS.key, 20)
    entries = session.createDataFrame(rows, "id bigint, token bigint, idle boolean")
    assert (
        collect_by_key(
            pairing.aggregate_pairs(entries, [count("*")], passive=col("idle"))
        )
        == expected
    )


def test_hot_token_pairs_are_balanced_and_not_shuffled(strained):
    entries = strained.range(120).selectExpr("id", "id div 1000 AS token")
    totals = pairing.aggregate_pairs(entries, [count("*")])
    assert totals.count() == 120 * 119 // 2
    assert largest_partition_share(totals) < 0.15
    assert "inline(cell_l" in get_final_plan(totals).split("Exchange")[0]


def test_small_tokens_are_preaggregated_before_shuffle_with_many_blocks(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(settings.PAIRS_PER_TASK.key, 100)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    monkeypatch.setattr(tiling, "task_count", lambda *_: 200_000)
    small_tokens = session.range(2000).selectExpr(
        "explode(sequence(0L, 4L)) AS id", "id AS token"
    )
    entries = small_tokens.union(
        session.range(100, 400).selectExpr("id", "-1 AS token")
    )

    totals = pairing.aggregate_pairs(entries, [count("*").alias("n")])
    plan = get_final_plan(totals)
    assert Counter(row.n for row in totals.collect()) == {2000: 10, 1: 300 * 299 // 2}
    assert all(
        step in plan.split("Exchange")[1] for step in ("partial_count", "inline(cell_l")
    )
    (stream,) = tiling.pair_streams(entries)
    assert largest_partition_share(stream.pairs.where("token = -1")) < 0.2


def test_anchor_token_shared_by_all_ids_generates_no_pairs(spark):
    entries = spark.range(20_000).selectExpr(
        "id", "explode(array(-1, id div 2)) AS token"
    )
    anchored = pairing.with_anchors(entries).withColumn("passive", pairing.is_anchor())
    (stream,) = tiling.pair_streams(anchored)
    assert stream.pairs.count() == 10_000


def test_pair_is_skipped_when_both_rows_have_bystander_flag(spark):
    entries = spark.range(900).selectExpr(
        "id", "id div 3 AS token", "id != 4 AS bystander"
    )
    (stream,) = tiling.pair_streams(entries)
    assert sorted(collect_rows(stream.pairs.select("id_a", "id_b"))) == [(3, 4), (4, 5)]


def test_links_expand_to_all_duplicates(strained, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_PART", 64)
    records = strained.range(203).selectExpr(
        "id", "if(id < 200, 0, id div 2) AS content"
    )
    grouped = copies.with_group_leaders(records, "content")
    cross_group_links = strained.createDataFrame([(0, 200, 200, 2)], copies.LINK_ENDS)
    links = copies.build_self_links(grouped).unionByName(cross_group_links)
    expected = list(combinations(range(202), 2))
    assert sorted(collect_rows(copies.expand_links(links, grouped))) == expected
    assert links.agg(F.sum(copies.link_pair_count())).first()[0] == len(expected)


def test_connected_components_of_chain_star_and_triangle(strained):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 450))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (900, 900)]
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(401, 450), 500], 400
    )
    roots = connected_components(
        strained.createDataFrame(edges, "id_a bigint, id_b bigint")
    )
    assert collect_by_key(roots, 1) == expected | {-1: -3, -2: -3}


@pytest.mark.parametrize(
    ("unit_length", "max_depth"), [(False, 14), (True, 14), (False, 1)]
)
def test_top_dot_products_match_brute_force(
    strained, unit_length, max_depth, monkeypatch
):
    """At depth 1, the cells are large enough to be split into chunks for scoring."""
    monkeypatch.setattr(nearest, "MAX_DEPTH", max_depth)
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(80, 3))
    targets = rng.normal(size=(300, 3)) * rng.lognormal(size=(300, 1))
    if unit_length:
        targets /= np.linalg.norm(targets, axis=1, keepdims=True)
    targets[200:], targets[0], queries[0], queries[3] = targets[200], 0, 0, targets[200]
    is_excluded = rng.random((80, 300)) < 0.2
    is_excluded[1], is_excluded[2] = True, np.arange(300) > 1

    def make_vectors_df(vectors, id_col):
        return strained.createDataFrame(enumerate(vectors.tolist()), [id_col, "vector"])

    excluded = strained.createDataFrame(
        np.argwhere(is_excluded).tolist(), ["query_id", "target_id"]
    )
    input_dfs = make_vectors_df(queries, "query_id"), make_vectors_df(
        targets, "target_id"
    )
    result = top_dot_products(*input_dfs, n_dims=3, k=5, excluded=excluded)

    scores = np.where(is_excluded, -np.inf, queries @ targets.T)
    top_scores = -np.sort(-scores, axis=1)[:, :5]
    actual = collect_by_key(result)
    assert len(actual) == np.isfinite(top_scores).sum()
    for (query, target), (score, rank) in actual.items():
        assert (
            score == pytest.approx(scores[query, target]) == top_scores[query, rank - 1]
        )


def test_scores_per_query_grow_sublinearly_with_target_count(spark, monkeypatch):
    session = spark.newSession()
    rng = np.random.default_rng(5)
    n_scores = Counter()
    session.conf.set(settings.VECTORS_PER_CELL.key, 64)
    original_score_visits = nearest._score_visits

    def count_and_score(visits, indexed_targets, *args):
        n_scores[indexed_targets.count()] += visits.join(
            indexed_targets, ["cell", "piece"]
        ).count()
        return original_score_visits(visits, indexed_targets, *args)

    def make_vectors_df(n_vectors, id_col):
        vectors = list(rng.normal(size=(n_vectors, 5)))
        return session.createDataFrame(
            pa.table({id_col: range(n_vectors), "vector": vectors})
        )

    monkeypatch.setattr(nearest, "_score_visits", count_and_score)
    no_exclusions = create_empty_table(session, "query_id bigint, target_id bigint")
    for n_targets in (2000, 32_000):
        top_dot_products(
            make_vectors_df(50, "query_id"),
            make_vectors_df(n_targets, "target_id"),
            5,
            10,
            no_exclusions,
        )
    assert n_scores[32_000] < 4 * n_scores[2000]


def test_tidy_deletes_tables_not_referenced_by_result(spark):
    tables = []

    @lineage.tidy
    def job():
        tables.extend(lineage.materialize(spark.range(size)) for size in (2, 3, 4))
        return tables[0].select(tables[1].agg(count("*")).scalar())

    assert collect_rows(job()) == [(3,), (3,)]
    table_exists = [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables
    ]
    assert table_exists == [True, True, False]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_df = lineage.materialize(spark.range(5))
    with lineage.scratch_scope(spark):
        assert lineage.materialize(outer_df) is outer_df
        (inner_paths,) = run_concurrently(
            spark, lambda: get_input_paths(lineage.materialize(spark.range(5)))
        )
        assert all(path.exists() for path in inner_paths)
    assert not any(path.exists() for path in inner_paths)
    assert outer_df.count() == 5
    shared_dir = urlparse(lineage.get_shared_dir(spark)).path
    assert all(path.is_relative_to(shared_dir) for path in get_input_paths(outer_df))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

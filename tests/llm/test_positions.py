"""Test that joins avoid shuffling text when the keys saturate the prefilter, using synthetic rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, rand

from tastemesh.llm.common import joins, positions
from tastemesh.plans.lineage import scala_seq_to_list
from tests.llm.corpus import documents
from tests.support import collect_rows

# Skewed join key: one ID accounts for a third of the rows.
IDS = [None, *range(2000), *[8] * 1000]
N_FILES = 12


@pytest.fixture(scope="module")
def rows(strained, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("positions") / "documents")
    documents_df = documents(
        strained, [(doc_id, f"text {i}") for i, doc_id in enumerate(IDS)]
    )
    documents_df.withColumn("_metadata", lit(1)).repartition(N_FILES).write.parquet(
        path
    )
    return strained.read.parquet(path)


@pytest.fixture
def keys(strained, monkeypatch):
    """Return every fourth ID twice, plus nulls. These keys would set every bit of the prefilter."""
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    return strained.range(0, 3000, 4).selectExpr(
        "explode(array(id, id, NULL)) AS doc_id"
    )


def expected(is_matched):
    indices = (
        i for i, doc_id in enumerate(IDS) if (doc_id in range(0, 3000, 4)) == is_matched
    )
    return Counter((IDS[i], f"text {i}") for i in indices)


def found(df):
    return Counter(collect_rows(df.select("doc_id", "text")))


def plan_nodes_with_text(df):
    """Execute a DataFrame and yield the physical plan nodes that output the ``text`` column."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif "text" in node.schema().fieldNames():
            stack += scala_seq_to_list(node.children())
            yield node


def test_text_is_not_shuffled_or_materialized(rows, keys):
    matched_df = joins.prefilter_by_keys(rows, keys)
    unmatched_df = joins.anti_join(rows, keys)
    assert (found(matched_df), found(unmatched_df)) == (expected(True), expected(False))
    for result_df in (matched_df, unmatched_df):
        assert result_df.columns == rows.columns
        assert set(rows.inputFiles()) <= set(result_df.inputFiles())
        assert not any(
            "Exchange" in node.nodeName() for node in plan_nodes_with_text(result_df)
        )


def test_batched_join_scans_and_materializes_each_text_once(rows, keys, monkeypatch):
    monkeypatch.setattr(positions, "MAX_WORDS_PER_WAVE", 4 * N_FILES)
    nodes = []
    original_materialize = positions.materialize

    def materialize_spy(df):
        nodes.extend(plan_nodes_with_text(df))
        return original_materialize(df)

    monkeypatch.setattr(positions, "materialize", materialize_spy)
    unmatched_df = joins.anti_join(rows, keys)
    assert (
        found(unmatched_df) == expected(False)
        and joins.materialize_and_cleanup(unmatched_df) is unmatched_df
    )
    assert not any("Exchange" in node.nodeName() for node in nodes)
    scans = [node for node in nodes if node.nodeName().startswith("Scan")]
    assert len(scans) > 1
    assert sum(scan.metrics().apply("numFiles").value() for scan in scans) == N_FILES


def test_handles_position_bitmap_too_large_to_broadcast(rows, keys, monkeypatch):
    monkeypatch.setattr(positions, "MAX_WORDS_PER_WAVE", 3)
    single_file_df = rows.sparkSession.read.parquet(rows.inputFiles()[0]).select(
        "doc_id", "text"
    )
    assert found(joins.prefilter_by_keys(single_file_df, keys)) == found(
        single_file_df.where("doc_id % 4 = 0")
    )


def test_only_deterministic_scans_have_positions(rows):
    assert positions.has_positions(
        rows.where("doc_id > 5").selectExpr("doc_id + 1 AS doc_id")
    )
    unsupported_dfs = rows.distinct(), rows.union(rows), rows.withColumn("draw", rand())
    assert not any(map(positions.has_positions, unsupported_dfs))


def test_empty_rows_and_empty_keys(rows, keys):
    assert positions.join_in_place(rows.where("false"), keys, "left_anti").count() == 0
    assert positions.join_in_place(rows, keys.limit(0), "left_anti").count() == len(IDS)

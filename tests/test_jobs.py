"""End-to-end tests for the batch jobs and the CLI, from CSV input to result files."""

import math

import pytest

from tastemesh import cli
from tastemesh.jobs import comparison, prediction, similarity
from tests import brute_force
from tests.odd_tables import HISTORY, REQUESTS
from tests.support import collect_by_key, collect_rows, read_output_lines

RATINGS = brute_force.latest_ratings(HISTORY)
REQUESTED_PAIRS = sorted({pair for pair in REQUESTS if None not in pair})
TRAIN = {
    pair: rating for pair, rating in RATINGS.items() if pair not in REQUESTED_PAIRS
}
SIMILAR_PAIRS = brute_force.similar_items(RATINGS)
EXPECTED = {
    "user_based": brute_force.user_based(TRAIN, REQUESTED_PAIRS),
    "item_based": brute_force.item_based(RATINGS, REQUESTED_PAIRS),
    "item_based_lsh": brute_force.item_based(RATINGS, REQUESTED_PAIRS, SIMILAR_PAIRS),
}


def write_csv(path, rows):
    path.write_text("".join(",".join(map(str, row)) + "\n" for row in rows))
    return str(path)


@pytest.fixture
def ratings(tmp_path):
    outdated = [(*pair, 1.5) for pair in list(RATINGS)[:40]]
    latest = [(*pair, rating, "a remark") for pair, rating in RATINGS.items()]
    # The second line is synthetic and deliberately malformed.
    return write_csv(
        tmp_path / "ratings.csv", [("u", "i", "r"), ("oops",), *outdated, *latest]
    )


@pytest.fixture
def requests(tmp_path):
    return write_csv(
        tmp_path / "requests.csv", [("u", "i"), *REQUESTED_PAIRS, *REQUESTED_PAIRS[:5]]
    )


def read_sorted_results(output_dir):
    rows = [line.split(", ") for line in read_output_lines(output_dir)]
    keys = [(int(first), int(second)) for first, second, _ in rows]
    assert keys == sorted(set(keys))
    return {key: float(row[2]) for key, row in zip(keys, rows)}


def test_similar_items_job_output_matches_returned_pairs(spark, ratings, tmp_path):
    (tmp_path / "out/pairs").mkdir(parents=True)
    (tmp_path / "out/pairs/part-99999").write_text("left by an earlier run\n")
    (tmp_path / "out/notes.txt").write_text("not the job's\n")
    pairs_df = similarity.similar_items_job(spark, ratings, f"{tmp_path}/out")
    assert (
        collect_by_key(pairs_df)
        == read_sorted_results(tmp_path / "out/pairs")
        == SIMILAR_PAIRS
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/ratings").count() == 1
    assert (tmp_path / "out/notes.txt").exists()


def test_check_job_evaluates_search_against_ground_truth_pairs(
    spark, ratings, tmp_path
):
    truth_path = write_csv(
        tmp_path / "pairs.csv", [(101, 100), (100, 101), (7, 7), (1, 777)]
    )
    report_df = similarity.similar_items_check_job(
        spark, ratings, truth_path, f"{tmp_path}/out"
    )
    n_found = len(SIMILAR_PAIRS)
    assert collect_rows(report_df) == [
        (n_found, 2, 1, n_found - 1, 1, 1 / n_found, 0.5)
    ]


def test_item_based_job_returns_both_variants(spark, ratings, requests, tmp_path):
    results = collect_by_key(
        prediction.item_based_cf_job(spark, ratings, requests, f"{tmp_path}/out")
    )
    for position, method in enumerate(("item_based", "item_based_lsh")):
        actual = {pair: values[position] for pair, values in results.items()}
        assert actual == read_sorted_results(tmp_path / f"out/{method}/predictions")
        assert actual == pytest.approx(EXPECTED[method], abs=1e-9)


def test_comparison_error_metrics_match_written_predictions(
    spark, ratings, requests, tmp_path
):
    report = collect_by_key(
        comparison.compare_methods_job(spark, ratings, requests, f"{tmp_path}/out"), 1
    )
    assert report.keys() == prediction.METHODS.keys()
    for method, (
        n_requested,
        n_scored,
        buckets,
        rmse,
        rmse_requested,
    ) in report.items():
        predictions = read_sorted_results(tmp_path / f"out/{method}/predictions")
        if method in EXPECTED:
            assert predictions == pytest.approx(EXPECTED[method], abs=1e-9)
        errors = [
            round(abs(predictions[key] - RATINGS[key]), 9)
            for key in predictions
            if key in RATINGS
        ]
        assert (n_requested, n_scored) == (len(REQUESTED_PAIRS), len(errors))
        assert buckets == [
            sum(min(int(error), 4) == bucket for error in errors) for bucket in range(5)
        ]
        assert rmse == pytest.approx(brute_force.rmse(predictions, RATINGS))
        assert rmse_requested == pytest.approx(rmse * math.sqrt(n_scored / n_requested))


def test_comparison_reruns_only_incomplete_or_stale_methods(
    spark, ratings, requests, tmp_path, monkeypatch
):
    calls, failing_methods = [], {"second"}

    def make_stub_method(name):
        def predict(inputs):
            calls.append(name)
            if name in failing_methods:
                raise RuntimeError("stopped for the test")
            return inputs.requests.selectExpr("*", "3D AS prediction")

        return predict

    def rerun():
        calls.clear()
        report_df = comparison.compare_methods_job(
            spark, ratings, requests, f"{tmp_path}/out"
        )
        assert report_df.count() == 2
        return sorted(calls)

    for module in (prediction, comparison):
        monkeypatch.setattr(
            module,
            "METHODS",
            {name: make_stub_method(name) for name in ("first", "second")},
        )
    with pytest.raises(RuntimeError, match="stopped for the test"):
        rerun()
    failing_methods.clear()
    assert rerun() == ["second"]
    assert rerun() == []
    write_csv(tmp_path / "requests.csv", [("u", "i"), (1, 2)])
    assert rerun() == ["first", "second"]


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    @pytest.mark.parametrize("command", ["user-based", "model-based"])
    def test_prediction_job_prints_report(
        self, command, ratings, requests, tmp_path, capsys
    ):
        assert cli.main([command, ratings, requests, f"{tmp_path}/out"]) == 0
        assert "rmse_requested" in capsys.readouterr().out
        assert read_sorted_results(
            tmp_path / f"out/{command.replace('-', '_')}/predictions"
        )

    def test_strict_validation_fails_on_malformed_line(
        self, ratings, requests, tmp_path, capsys
    ):
        args = ["validate", ratings, f"{tmp_path}/out", "--requests", requests]
        assert cli.main(args) == 0
        assert "requests.csv" in capsys.readouterr().out
        assert cli.main([*args, "--strict"]) == 1
        assert "ratings.csv, line 2" in capsys.readouterr().err

    def test_query_is_listed_and_writes_result(self, spark, odd_dir, tmp_path, capsys):
        assert cli.main(["list-queries"]) == 0
        assert "holdout_random_split: " in capsys.readouterr().out
        assert cli.main(["query", "holdout_random_split", odd_dir, str(tmp_path)]) == 0
        assert spark.read.parquet(f"{tmp_path}/result").count() == len(RATINGS)
        assert read_output_lines(tmp_path / "requests")

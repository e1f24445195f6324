"""Tests that jobs split ratings into training and holdout sets at read time. Data is synthetic."""

from tastemesh.jobs.prediction import PredictionInputs
from tests.support import collect_by_key
from tests.test_traffic import shuffled


def test_train_and_holdout_sets_need_no_extra_shuffle(strained, tmp_path):
    (tmp_path / "ratings").write_text("user,item,rating\n1,7,2\n1,8,3\n2,7,4\n1,7,5\n")
    (tmp_path / "requests").write_text("user,item\n1,7\n1,7\n3,9\n")
    paths = (str(tmp_path / name) for name in ("ratings", "requests", "output"))
    inputs = PredictionInputs.read(strained, *paths, strict=False)
    dfs = inputs.ratings, inputs.holdout.train, inputs.holdout.truth
    (ratings, train, truth), n_shuffled_rows, _ = shuffled(
        strained, lambda: [collect_by_key(df) for df in dfs]
    )
    assert (train, truth) == ({(1, 8): 3.0, (2, 7): 4.0}, {(1, 7): 5.0})
    assert ratings == train | truth
    assert n_shuffled_rows == 0

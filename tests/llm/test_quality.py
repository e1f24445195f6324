import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tastemesh.llm import queries
from tastemesh.llm.classify.quality import (
    drop_low_quality,
    score_quality,
    parse_url_site,
)
from tastemesh.llm.classify.shrinkage import VarianceComponents, with_priors
from tastemesh.llm.common.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import collect_by_key, collect_rows, fetch_sql_rows

SCHEMA = "doc_id long, text string, source string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
EVIDENCE_SCHEMA = "host string, path string, evidence double"


def test_recovers_variance_components_of_simulated_hierarchy(spark):
    rng, path_stats = np.random.default_rng(1), []
    for host, host_mean in enumerate(rng.normal(0.5, 0.2, 600)):
        for path_mean in rng.normal(host_mean, 0.1, rng.integers(1, 6)):
            values = rng.normal(path_mean, 0.3, rng.integers(1, 40))
            path_stats.append(
                (host, float(len(values)), values.sum(), values.var() * len(values))
            )
    schema = "host long, n double, total double, scatter double"
    components = VarianceComponents.estimate(make_df(spark, path_stats, schema))
    variances = (
        components.host_variance,
        components.path_variance,
        components.document_variance,
    )
    assert np.sqrt(variances) == pytest.approx([0.2, 0.1, 0.3], rel=0.12)


def test_shrinkage_is_strongest_for_sparse_sites(spark):
    rng = random.Random(2)
    sites = {f"host{n}": (rng.uniform(0.4, 1), 40) for n in range(30)}
    sites |= {"large": (0, 400), "sparse": (0, 2), "single": (0, 1)}
    rows = [
        (host, f"path{i % 2}", float(rng.random() < rate))
        for host, (rate, size) in sites.items()
        for i in range(size)
    ]
    rows += [("large", "new", 1.0), *[("host0", "spam", 0.0)] * 60]
    evidence_df = make_df(spark, rows, EVIDENCE_SCHEMA).select(
        "host", "path", "evidence"
    )
    rows_by_site = {
        (row.host, row.path): row for row in with_priors(evidence_df).collect()
    }
    large, sparse, single = (
        rows_by_site[host, "path0"] for host in ("large", "sparse", "single")
    )
    mean = np.mean([row[2] for row in rows])
    assert large.host_quality < sparse.host_quality < single.host_quality < mean
    assert single.prior == pytest.approx(mean)
    assert rows_by_site["large", "new"].prior < mean - 0.1
    assert (
        rows_by_site["host0", "spam"].prior
        < 0.1
        < 0.7
        < rows_by_site["host0", "path0"].prior
    )


def test_site_prior_determines_outcome_only_for_ambiguous_texts(spark):
    rng = random.Random(3)
    ambiguous_text = "12 34 56 78 90"
    rows = [(generate_prose(rng, 8), f"good{n % 5}", 1) for n in range(300)]
    rows += [(generate_low_quality_text(rng), f"bad{n % 5}", 0) for n in range(300)]
    rows += [(ambiguous_text, "mixed", n % 2) for n in range(60)]
    labels_df = make_df(
        spark, [(doc_id, row[2]) for doc_id, row in enumerate(rows)], LABEL_SCHEMA
    )
    unlabeled = {
        -1: (ambiguous_text, "good0", True),
        -2: (ambiguous_text, "bad0", False),
        -3: (generate_prose(rng, 8), "bad0", True),
        -4: (generate_low_quality_text(rng), "good0", False),
        -5: (generate_prose(rng, 8), None, True),
        -6: (generate_prose(rng, 40_000), "good0", True),
        -7: (None, None, False),
        -8: (" \n", "good0", False),
    }
    all_rows = [
        (doc_id, *row[:2], None)
        for doc_id, row in [*enumerate(rows), *unlabeled.items()]
    ]
    scores_df = score_quality(
        make_df(spark, all_rows, SCHEMA), labels_df, "source", "lang"
    )
    kept_by_id = collect_by_key(
        scores_df.where("doc_id < 0").select("doc_id", "kept"), 1
    )
    assert kept_by_id == {doc_id: row[2] for doc_id, row in unlabeled.items()}


def test_keeps_all_non_blank_texts_without_usable_labels(spark):
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[-1], (None, "no id", "a", "b")]
    labels_df = make_df(
        spark, [(4, None), (5, 7), (6, 0), (6, 0), (None, 1), (99, 1)], LABEL_SCHEMA
    )
    input_df = make_df(spark, rows, SCHEMA)
    filtered_df = drop_low_quality(input_df, labels_df, "source", "lang")
    assert filtered_df.columns == input_df.columns
    assert sorted(collect_rows(filtered_df.select("text"))) == sorted(
        row[1:2] for row in rows[4:]
    )


def test_empty_tables(spark):
    empty_dfs = make_df(spark, [], SCHEMA), make_df(spark, [], LABEL_SCHEMA)
    assert score_quality(*empty_dfs, "source", "lang").count() == 0


def test_parses_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/blog/1?x=2",
        "http://example.org/page",
        "not a url",
        None,
    ]
    urls_df = make_df(spark, list(enumerate(urls)), "n long, url string")
    sites_df = urls_df.select("n", *parse_url_site(col("url")))
    assert [site[1:] for site in sorted(collect_rows(sites_df))] == [
        ("example.org", "blog"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_held_out_accuracy(spark, larger_dir):
    documents_df = read_corpus_table(spark, larger_dir, "documents")
    labels_df = read_corpus_table(spark, larger_dir, "labels")
    scores_df = score_quality(
        documents_df, labels_df.where("doc_id % 2 = 0"), **queries.SITE_COLUMNS
    )
    held_out_df = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rate_by_label = collect_by_key(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))), 1
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.2


def test_rejects_good_texts_with_scrambled_letters(spark, larger_dir):
    rng = random.Random(4)
    sql = "SELECT doc_id, text, source, lang FROM documents"
    good_rows = fetch_sql_rows(
        f"{sql} JOIN labels USING (doc_id) WHERE quality = 1 ORDER BY 1", larger_dir
    )
    # Deliberately corrupted copies that preserve the originals' word lengths, case and punctuation.
    scrambled_rows = [
        (
            -1 - doc_id,
            re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text),
            *site,
        )
        for doc_id, text, *site in good_rows[:100]
    ]
    documents_df = make_df(
        spark, fetch_sql_rows(sql, larger_dir) + scrambled_rows, SCHEMA
    )
    labels_df = read_corpus_table(spark, larger_dir, "labels")
    scores_df = score_quality(documents_df, labels_df, **queries.SITE_COLUMNS)
    kept_by_id = collect_by_key(scores_df.select("doc_id", "kept"), 1)
    assert sum(kept_by_id[row[0]] for row in scrambled_rows) <= 2
    assert sum(not kept_by_id[row[0]] for row in good_rows) <= 2


def test_word_features_separate_texts_with_identical_structure(spark):
    rng = random.Random(5)
    vocabularies = [["spam", "maps", "amps"], ["pams", "samp", "masp"]]
    rows = [
        (n, " ".join(rng.choices(vocabularies[n % 2], k=30)), None, None)
        for n in range(200)
    ]
    rows += [
        (n, " ".join(vocabularies[0] + vocabularies[1] * 9), None, None)
        for n in range(201, 300, 2)
    ]
    labels_df = make_df(
        spark, [(row[0], row[0] % 2) for row in rows[50:]], LABEL_SCHEMA
    )
    scores_df = score_quality(make_df(spark, rows, SCHEMA), labels_df, "source", "lang")
    assert all(row.kept == row.doc_id % 2 for row in scores_df.collect())


def test_query_matches_dense_gaussian_model_posteriors(spark, sample_dir, monkeypatch):
    components = VarianceComponents(
        mean=0.8, host_variance=0.02, path_variance=0.01, document_variance=0.1
    )
    monkeypatch.setattr(VarianceComponents, "estimate", lambda _: components)
    actual = queries.document_quality(spark, sample_dir).orderBy("doc_id").toPandas()
    sites = fetch_sql_rows(
        "SELECT source, lang FROM documents ORDER BY doc_id", sample_dir
    )
    hosts, paths = np.array(sites).T
    host_cov = components.host_variance * (hosts[:, None] == hosts)
    path_cov = host_cov + components.path_variance * (host_cov > 0) * (
        paths[:, None] == paths
    )
    precision = np.linalg.pinv(
        path_cov + components.document_variance * np.eye(len(actual))
    )
    weighted_residuals = precision @ (actual.evidence - components.mean)
    assert actual.host_quality.to_numpy() == pytest.approx(
        components.mean + host_cov @ weighted_residuals
    )
    assert actual.path_quality.to_numpy() == pytest.approx(
        components.mean + path_cov @ weighted_residuals
    )

    def to_odds(probability, epsilon):
        return 1 / (1 / np.clip(probability, epsilon, 1 - epsilon) - 1)

    [(base_rate,)] = fetch_sql_rows("SELECT avg(quality) FROM labels", sample_dir)
    leave_one_out_prior = actual.evidence - weighted_residuals / precision.diagonal()
    posterior_odds = (
        to_odds(actual.evidence, 0.001)
        * to_odds(leave_one_out_prior, 0.05)
        / to_odds(base_rate, 0.05)
    )
    assert actual.score.to_numpy() == pytest.approx(
        (posterior_odds / (1 + posterior_odds)).to_numpy()
    )

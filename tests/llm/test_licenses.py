"""Tests for license detection, using synthetic notices whose wording is held out from training."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from tastemesh.llm import queries
from tastemesh.llm.classify import license_templates
from tastemesh.llm.classify.license_model import LicenseModel
from tastemesh.llm.classify.licenses import scan_licenses, train_license_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_by_key, collect_rows, fetch_sql_rows

HELD_OUT_NOTICES = {
    "This library is distributed under the MIT license.": "MIT",
    "The project is licensed under the Apache License 2.0.": "Apache",
    "You may copy it under the terms of the GNU General Public License version 2.": "GPL",
    "The plug-in is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "These files are available under the Mozilla Public License 2.0.": "MPL",
    "Photos licensed under CC BY-SA 4.0, see the credits.": "CC-BY-SA",
    "The article is licensed under CC BY-NC 4.0": "CC-BY-NC",
    "The dataset is licensed under CC BY 4.0.": "CC-BY",
    "Copyright 2020 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions\n * are met:": "BSD",
    "This work is licensed under the Pebble Sharing License.": "unknown",
    "Released under the Willow Public License, version 3.": "unknown",
    "He went to MIT to study the history of the Apache.": "none",
    "This project is not licensed under the MIT License.": "none",
    "The album was released under a different title.": "none",
    "Human rights belong to all, and tables can be reserved.": "none",
}

# Many systems install full license texts in this directory.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FAMILIES_BY_FILE = {
    "Apache-2.0": "Apache",
    "Artistic": "Artistic",
    "BSD": "BSD",
    "CC0-1.0": "public-domain",
    "GFDL-1.3": "GFDL",
    **{f"GPL-{version}": "GPL" for version in (1, 2, 3)},
    **{f"LGPL-{version}": "LGPL" for version in (2, 2.1, 3)},
    **{f"MPL-{version}": "MPL" for version in (1.1, 2.0)},
}

STORED_NOTICES_SQL = """
SELECT doc_id, coalesce(list(family ORDER BY family) FILTER (contains(text, wording)), [])
FROM documents, (VALUES
    ('GNU General Public License', 'GPL'), ('MIT License', 'MIT'), ('Apache License', 'Apache'),
    ('CC BY-NC', 'CC-BY-NC'), ('All rights reserved', 'proprietary')) AS known(wording, family)
GROUP BY doc_id
"""


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 6) for _ in range(500)] + [
        "Released under the MIT License."
    ] * 50
    return train_license_model(
        documents(spark, list(enumerate(texts + EDGE_CASE_TEXTS)))
    )


def test_classifies_held_out_notices_embedded_in_prose(spark, model):
    rng = random.Random(2)
    texts = [
        f"{generate_prose(rng, 9)}\n{text}\n\n{generate_prose(rng, 9)}"
        for text in HELD_OUT_NOTICES
    ]
    result_df = scan_licenses(documents(spark, list(enumerate(texts))), model)
    assert (
        dict(
            zip(HELD_OUT_NOTICES, (row.license for row in sorted(result_df.collect())))
        )
        == HELD_OUT_NOTICES
    )


def detect_licenses(spark, model, texts):
    result_df = scan_licenses(documents(spark, list(enumerate(texts))), model)
    return [row.license for row in sorted(result_df.collect())]


def header(family):
    passages = license_templates.LICENSE_PASSAGES[family]
    return " ".join(["Copyright 2020 Example. All rights reserved.", *passages[:3]])


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system has no license texts"
)
def test_classifies_full_license_texts(spark, model):
    texts = [(SYSTEM_LICENSES_DIR / name).read_text() for name in FAMILIES_BY_FILE]
    assert (
        dict(zip(FAMILIES_BY_FILE, detect_licenses(spark, model, texts)))
        == FAMILIES_BY_FILE
    )


def test_license_grant_overrides_all_rights_reserved_at_any_line_width(spark, model):
    cases = [
        (name, width)
        for name in ("GPL", "LGPL", "AGPL", "BSD", "MIT")
        for width in range(40, 201)
    ]
    detected = detect_licenses(
        spark, model, [textwrap.fill(header(name), width) for name, width in cases]
    )
    assert [case for case, family in zip(cases, detected) if family != case[0]] == []


def test_families_excluded_from_training_are_unknown(spark):
    rng = random.Random(4)
    held_out = ("BSD", "AGPL", "MPL", "GFDL", "zlib")
    train_templates = [
        template
        for template in license_templates.build_templates()
        if template[0] not in held_out
    ]
    model = LicenseModel.train(
        spark, [generate_prose(rng, 3) for _ in range(300)], train_templates
    )
    assert detect_licenses(spark, model, map(header, held_out)) == ["unknown"] * len(
        held_out
    )


def test_notices_match_reference(spark, model):
    def extract_ngrams(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return {*words, *map(" ".join, pairwise(words))}

    templates = [
        (family, extract_ngrams(text))
        for family, text in license_templates.build_templates()
    ]
    n_families = Counter(
        ngram for _, ngram in {(name, g) for name, ngrams in templates for g in ngrams}
    )
    extra_texts = [
        *license_templates.build_unknown_notices(),
        *license_templates.HARD_NEGATIVES,
    ]
    extra_texts += [
        *license_templates.build_negated_notices(),
        license_templates.LEGAL_WORDS,
    ]
    vocabulary = sorted(set(n_families).union(*map(extract_ngrams, extra_texts)))
    weights = dict(zip(vocabulary, model.weights[model.wording._positions(vocabulary)]))

    def compute_similarity(family, template_ngrams, doc_ngrams):
        keywords = {
            keyword.lower()
            for keyword in license_templates.FAMILY_KEYWORDS.get(family, ())
        }
        ngram_sets = template_ngrams & doc_ngrams, template_ngrams
        shared_weight, total_weight = (
            sum(n_families[ngram] ** -0.5 for ngram in ngrams) for ngrams in ngram_sets
        )
        return (
            shared_weight / total_weight
            if keywords & doc_ngrams or not keywords & template_ngrams
            else 0
        )

    texts = [text for text, family in HELD_OUT_NOTICES.items() if family != "none"]
    for row in scan_licenses(documents(spark, list(enumerate(texts))), model).collect():
        doc_ngrams, (notice,) = extract_ngrams(texts[row.doc_id]), row.notices
        exp_logits = np.exp(
            model.intercepts + sum(weights.get(ngram, 0) for ngram in doc_ngrams)
        )
        predicted = model.classes[exp_logits.argmax()]
        similarities = [
            compute_similarity(predicted, ngrams, doc_ngrams)
            for family, ngrams in templates
            if family == predicted
        ]
        assert notice.predicted == predicted
        assert notice.probability == pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-4
        )
        assert notice.similarity == pytest.approx(
            max(similarities, default=0), abs=1e-4
        )


def test_prose_has_no_notices(spark, model):
    rng = random.Random(3)
    rows = list(
        enumerate([generate_prose(rng, 12) for _ in range(300)] + EDGE_CASE_TEXTS)
    )
    result_df = scan_licenses(documents(spark, rows), model)
    assert collect_by_key(result_df, 1) == {
        doc_id: ("none", [], []) for doc_id, _ in rows
    }


def test_scans_full_text_and_handles_null_and_duplicate_ids(spark, model):
    text = (
        "Some words.\n" * 200_000
        + "Released under the MIT License.\nAll rights reserved."
    )
    rows = [(1, text), (None, "All rights reserved."), (2, None), (2, None)]
    result_df = scan_licenses(documents(spark, rows), model)
    assert_same_rows(
        collect_rows(
            result_df.select("doc_id", "license", "families", "notices.line_no")
        ),
        [
            (1, "MIT", ["MIT", "proprietary"], [200_000, 200_001]),
            (None, "proprietary", ["proprietary"], [0]),
            *[(2, "none", [], [])] * 2,
        ],
    )


def test_prediction_below_min_similarity_is_unknown(spark, model):
    rows = [(1, "This library is distributed under the MIT license.")]
    (notice,) = (
        scan_licenses(documents(spark, rows), model, min_similarity=0.99)
        .first()
        .notices
    )
    assert (notice.predicted, notice.family) == ("MIT", "unknown")


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df, train_license_model(empty_df)).count() == 0


def test_query_finds_the_stored_notices(spark, larger_dir):
    result_df = queries.document_licenses(spark, larger_dir).select(
        "doc_id", "families"
    )
    assert collect_by_key(result_df, 1) == dict(
        fetch_sql_rows(STORED_NOTICES_SQL, larger_dir)
    )

"""Scan every paragraph of a corpus for license notices, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemesh.llm.classify.license_model import NONE, UNKNOWN, LicenseModel
from tastemesh.llm.classify.license_templates import PROPRIETARY_FAMILY
from tastemesh.llm.common.batches import Columns, derive
from tastemesh.llm.common.joins import bounded_sample
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.tables import select_texts
from tastemesh.llm.common.words import split_lines

# Lines that do not match are treated as wrapped onto the next line, regardless of length.
PARAGRAPH_END = r"""[.!?]["')]*\s*$|^[\s#*/;=-]*$"""

# Cap on a family's evidence: this many matched template words are considered conclusive.
SUFFICIENT_EVIDENCE = 24.0

NOTICES_SCHEMA = """notices array<struct<line_no int, family string, predicted string,
    probability double, similarity double, evidence double>>"""


def train_license_model(
    documents: DataFrame, max_examples: int = 2000, max_example_chars: int = 5000
) -> LicenseModel:
    """Train a model, using one line each from up to ``max_examples`` documents as negatives.

    Sampled lines longer than ``max_example_chars`` are skipped to bound the sample size in bytes.
    """
    lines = split("text", "\n")
    line = get(lines, pmod(xxhash64("doc_id"), array_size(lines)).cast("int"))
    examples_df = select_texts(documents).select(
        "doc_id", make_valid_utf8(line).alias("line")
    )
    short_line = when(length("line") <= max_example_chars, col("line"))
    sample_df = bounded_sample(
        examples_df.withColumn("line", short_line), max_examples, "doc_id"
    )
    prose = [row.line for row in sample_df.collect() if row.line]
    return LicenseModel.train(documents.sparkSession, prose)


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Classify all paragraphs, and confirm each predicted family against its templates.

    Returns one row per input row: ``doc_id``, its ``license``, the sorted confirmed ``families``,
    and the ``notices``. Each notice has its starting ``line_no``, the ``predicted`` class, its
    calibrated ``probability``, the ``similarity`` to the class's closest template, and the
    ``family``, which is ``unknown`` unless both scores meet their thresholds. Its ``evidence`` is
    the highest similarity-weighted word count among the templates that confirm it.

    The ``license`` is the family with the most total evidence, capped at ``SUFFICIENT_EVIDENCE``;
    ties go to the family that appears first. "All rights reserved" often precedes a license grant,
    so ``proprietary`` is chosen only if there is no other notice. The fallbacks are ``unknown``
    (no confirmed family) and ``none`` (no notices).

    A paragraph ends at a line that is blank or ends a sentence. Null or empty texts have no
    notices. IDs may be null or duplicated, and texts may have any length. Other columns are
    dropped, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scan_batch = partial(_scan, broadcast_model, min_similarity)
    families = array_distinct("notices.family")
    return derive(select_texts(documents), "text", scan_batch, NOTICES_SCHEMA).select(
        "doc_id",
        coalesce(
            array_min(transform(families, _family_sort_key)).family, lit(NONE)
        ).alias("license"),
        sort_array(array_remove(families, UNKNOWN)).alias("families"),
        "notices",
    )


def split_paragraphs(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the paragraphs of all texts, and their starting line numbers grouped by text."""
    lines, line_numbers = split_lines(texts)
    is_last = np.asarray(pc.match_substring_regex(lines.to_binary(), PARAGRAPH_END))
    is_first = np.roll(is_last, 1) | (line_numbers.values == 0)
    return lines.merge(np.flatnonzero(np.append(is_first, True))), line_numbers.where(
        is_first
    )


def _family_sort_key(family: Column) -> Column:
    """Build a sort key: non-proprietary first, then highest capped evidence, then earliest line."""
    family_notices = F.filter("notices", lambda notice: notice.family == family)
    evidence = aggregate(family_notices.evidence, lit(0.0), lambda acc, x: acc + x)
    negated_evidence = -least(evidence, lit(SUFFICIENT_EVIDENCE))
    return struct(
        family == PROPRIETARY_FAMILY,
        negated_evidence,
        family_notices[0].line_no,
        family.alias("family"),
    )


def _scan(model: Broadcast, min_similarity: float, texts: pa.Array) -> Columns:
    paragraphs, line_numbers = split_paragraphs(RaggedArray.of_binary(texts))
    fields = model.value.classify(paragraphs, min_similarity)._asdict()
    notice_indices = fields.pop("paragraphs")
    notices = pa.record_batch(
        {"line_no": line_numbers.values[notice_indices], **fields}
    ).to_struct_array()
    offsets = np.searchsorted(notice_indices, line_numbers.offsets)
    return {"notices": pa.ListArray.from_arrays(offsets, notices)}

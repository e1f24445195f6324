import random

import numpy as np
import pytest

import corpus_pipeline
from tastemesh.llm.common.joins import materialize_and_cleanup
from tests.llm.corpus import (
    make_df,
    encode_text,
    generate_low_quality_text,
    generate_prose,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "This footer is on many of the pages, and says nothing."
JUNK = range(100, 160)
EXACT_COPY = 200
REWRAPPED_COPY = 201
NULL_TEXT = 202


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, f"site{doc_id % 3}", None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in texts if doc_id % 4]
    make_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = {doc_id: f"{generate_prose(rng, 15)}\n{FOOTER}" for doc_id in range(100)}
    texts |= {doc_id: generate_low_quality_text(rng) for doc_id in JUNK}
    rewrapped = texts[2].replace("\n", " ")
    return texts | {EXACT_COPY: texts[1], REWRAPPED_COPY: rewrapped, NULL_TEXT: None}


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, texts, word_tokenizer
):
    data_dir = write_tables(spark, tmp_path, texts)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].schema == stage_dfs[0].schema
        stage_dfs.append(materialize_and_cleanup(stage(spark, stage_dfs[-1], data_dir)))
    quality_filtered, exact_deduped, near_deduped, packed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[1:]
    )
    assert texts.keys() - quality_filtered.keys() == {*JUNK, NULL_TEXT}
    assert quality_filtered.keys() - exact_deduped.keys() == {EXACT_COPY}
    assert exact_deduped.keys() - near_deduped.keys() == {REWRAPPED_COPY}
    assert near_deduped.keys() == packed.keys()
    for doc_id, row in near_deduped.items():
        assert row.text == (
            texts[doc_id].removesuffix(f"\n{FOOTER}") if doc_id else texts[0]
        )
        assert row.n_chars == len(row.text)
        token_ids = np.frombuffer(packed[doc_id].ids, "<u4")
        assert token_ids.tolist() == [*encode_text(word_tokenizer, row.text), 2]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).count() == 0


def test_end_to_end_with_very_long_text_and_duplicate_rows(spark, tmp_path, texts):
    rng = random.Random(2)
    long_text = "\n".join(
        generate_prose(rng, 4).replace("\n", " ") for _ in range(3000)
    )
    data_dir = write_tables(spark, tmp_path, texts | {301: long_text})
    duplicates_df = make_df(spark, [(5, texts[5], None, "site2", None)] * 2, SCHEMA)
    duplicates_df.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    chunks = corpus_pipeline.run(spark, data_dir).drop("ids").collect()
    assert {chunk.doc_id for chunk in chunks} == {*range(100), 301}
    long_text_chunks = [chunk for chunk in chunks if chunk.doc_id == 301]
    assert (
        sum(chunk.length for chunk in long_text_chunks)
        == long_text_chunks[0].doc_tokens
        > 100_000
    )
    assert max(chunk.offset + chunk.length for chunk in chunks) == 4096

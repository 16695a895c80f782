"""Tests for the corpus pipeline, using synthetic documents with one test case per stage."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from earlytally.llm.corpus import DOCUMENT_COLUMNS
from earlytally.llm.packing import TOKENIZER_FILE
from earlytally.scratch import stage
from tests.llm.rows import generate_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(900, 30)
# "grubby" is a placeholder for a toxic term, and the email address is synthetic.
TEXTS = {i: generate_text(i, 40) + " grubby" * (i % 4 == 0) for i in range(120)} | {
    201: generate_text(1, 40).upper(),
    202: f"{generate_text(202, 50)} {BENCHMARK_ITEM}",
    203: "write to me@example.com today",
    204: None,
    205: "",
    206: generate_text(206, 30_000, "bo gu zi na fe"),
    None: "a text without an id",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (i, text, None, None, None if text is None else len(text))
        for i, text in TEXTS.items()
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(120)]
    tables = {
        "documents": with_clashing_columns(
            spark.createDataFrame(rows + rows[:9], SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir):
    docs, dropped_ids_by_stage, remaining_ids = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
        set(TEXTS),
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, with_clashing_columns(docs), data_dir))
        assert docs.columns == list(DOCUMENT_COLUMNS)
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_ids_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert dropped_ids_by_stage == [set(range(0, 120, 4)), {201, 205}, {202}, set()]
    assert docs.count() == len(rows_by_id)
    assert (rows_by_id[203].text, rows_by_id[203].n_chars) == (
        "write to [EMAIL] today",
        22,
    )
    assert all(
        row.text == TEXTS[doc_id] for doc_id, row in rows_by_id.items() if doc_id != 203
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        for doc_id, row in rows_by_id.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, data_dir, name):
    transform = dict(corpus_pipeline.STAGES)[name]
    assert transform(spark, spark.createDataFrame([], SCHEMA), data_dir).count() == 0

"""Test the pipeline end to end and the predefined plans on the test datasets. Toxic content and PII are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_records,
    run_sql,
    read_table_records,
)
from tests.llm.corpus import (
    assert_pieces_contiguous,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_loss
from topictide.llm import plans
from topictide.llm.tokenizer_files import resolve_tokenizer_path

PASSAGE = prose(900, 80)
CARD = "4111111111111111"


@pytest.fixture(autouse=True)
def secret_key(spark):
    spark.conf.set(plans.SECRET_CONFIG_KEY, "made-up key")
    yield
    spark.conf.unset(plans.SECRET_CONFIG_KEY)


def write_input_tables(spark, data_dir, rows, labels) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    with_conflicting_columns(docs, "kept_text", "toxicity").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_despite_executor_loss_before_each_write(
    spark, tmp_path, monkeypatch
):
    rows = [
        (seed, prose(seed, 40) + " grobnik dolthead" * (seed % 4 == 0))
        for seed in range(100, 300)
    ]
    rows += [
        (1, prose(901, 900)),
        (2, prose(901, 900).upper().replace("É", "é").replace("Ü", "ü")),
    ]
    rows += [
        (3, f"one<{PASSAGE}>"),
        (4, f"{prose(902, 300)}[{PASSAGE}]"),
        (5, f"pay {CARD} now"),
        *make_edge_case_rows(),
    ]
    input_dir = write_input_tables(
        spark, tmp_path, rows, [(seed, int(seed % 4 == 0)) for seed in range(100, 300)]
    )
    stage_inputs = []
    original_write = DataFrameWriter.parquet

    def capture_input(stage):
        return lambda session, docs, data_dir: stage_inputs.append(
            collect_records(docs)
        ) or stage(session, docs, data_dir)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: simulate_executor_loss(spark) or original_write(*args),
    )
    pieces = collect_records(corpus_pipeline.run(spark, input_dir))

    raw, non_toxic, near_deduped, substring_deduped, pseudonymized = (
        {row["doc_id"]: row["text"] for row in docs} for docs in stage_inputs
    )
    assert raw.keys() - non_toxic.keys() == set(range(100, 300, 4))
    assert non_toxic.keys() - near_deduped.keys() == {2, 1001, 1002, 1003}
    assert {
        doc_id: text
        for doc_id, text in substring_deduped.items()
        if doc_id in range(2000) and text != near_deduped[doc_id]
    } == {
        3: "one<>",
        4: f"{prose(902, 300)}[]",
    }
    assert (
        re.fullmatch(r"pay 4\d{15} now", pseudonymized[5])
        and CARD not in pseudonymized[5]
    )
    for row in (row for docs in stage_inputs for row in docs):
        assert (
            list(row) == list(stage_inputs[0][0])
            and row["kept_text"] == row["toxicity"] == "mine"
        )
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(plans.PACKING_TOKENIZER))
    token_counts = [
        len(tokenizer.encode(row["text"] or "", add_special_tokens=False)) + 1
        for row in stage_inputs[-1]
    ]
    assert sum(piece["length"] for piece in pieces) == sum(token_counts)
    (payment_token_ids,) = (
        np.frombuffer(piece["token_ids"], "<u4").tolist()
        for piece in pieces
        if piece["doc_id"] == 5
    )
    assert payment_token_ids == [
        *tokenizer.encode(pseudonymized[5], add_special_tokens=False).ids,
        1,
    ]
    assert_pieces_contiguous(pieces, 2048)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        collect_records(
            corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], []))
        )
        == []
    )


def test_nearest_vectors_match_reference_sql(spark, small_dir):
    neighbors_df = plans.nearest_vectors(spark, small_dir)
    assert_rows_equal(neighbors_df, run_sql(small_dir, plans.NEAREST_VECTORS_SQL))
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(neighbors_df))


def test_toxicity_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_records(medium_dir, "labels")
    }
    scores = collect_records(
        plans.toxicity_scores(spark, medium_dir).filter("held_out")
    )
    held_out = [
        (labels[row["doc_id"]], row["predicted"])
        for row in scores
        if row["doc_id"] in labels
    ]
    assert np.mean([label == predicted for label, predicted in held_out]) > 0.94
    assert np.mean([predicted for label, predicted in held_out if label]) > 0.6

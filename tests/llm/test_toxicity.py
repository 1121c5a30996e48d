"""Tests for toxicity features against hand-computed values and accuracy on held-out data. The insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, collect_records
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from topictide.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity
from topictide.llm.toxicity_features import FEATURES, extract_text_features

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("grobnik", "grobnak", "sludgewit", "dolthead")


def abusive(seed: int, words: int) -> str:
    return f"{prose(seed, words)} you {' '.join(random.Random(seed).choices(INSULTS, k=3))}! {prose(-seed, 9)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (seed, (abusive if seed % 4 == 0 else prose)(seed, 10 + seed % 90))
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(300)] + [
        (0, 1),
        (None, 1),
        (1000, 0),
        (1001, None),
        (-5, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), "label", "toxic", "fold"
    )
    return fit_toxicity(
        docs,
        create_df(spark, labels, LABEL_SCHEMA),
        ToxicitySettings(max_training_rows=250, trees=5),
    )


def test_features_match_hand_computed_values():
    texts = pa.array(
        ["You are a GROB!! gr0b, grobby", "", "grob " + "x " * 60 + "grob"]
    )
    weights = np.array([[2.0, 0.0], [1.0, 3.0]])
    rows = extract_text_features(
        texts, pa.array(["grob", "grob-"]), weights, np.array([0, 0, 1])
    )
    short_features, empty_features, long_features = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert short_features == pytest.approx(
        {
            **{
                "word_hits": 2,
                "word_density": 4 / 6,
                "word_strongest": 2,
                "word_burst": 4,
            },
            **{
                "stem_hits": 3,
                "stem_density": 3 / 6,
                "stem_strongest": 1,
                "stem_burst": 3,
            },
            **{
                "word_second_person_proximity": 1 / 3,
                "stem_second_person_proximity": 1 / 3,
            },
            **{
                "second_person_rate": 1 / 6,
                "capitalised_rate": 2 / 6,
                "all_capitals_rate": 1 / 6,
            },
            **{
                "exclamation_rate": 1 / 6,
                "punctuation_rate": 2 / 6,
                "repeated_punctuation_rate": 1 / 6,
            },
            **{"obfuscation_rate": 1 / 6, "log_words": np.log(7)},
        }
    )
    assert not any(empty_features.values())
    assert [
        long_features[name]
        for name in ("word_hits", "stem_hits", "stem_burst", "stem_strongest")
    ] == [0, 2, 3, 3]
    assert long_features["stem_second_person_proximity"] == 0


def test_drops_unseen_abuse_even_when_obfuscated_or_at_the_end_of_long_text(
    spark, model
):
    clean_rows = [(seed, prose(seed, seed % 200)) for seed in range(500, 560)] + [
        (1, prose(1, 40_000)),
        (2, None),
    ]
    toxic_rows = [(seed, abusive(seed, 50)) for seed in range(600, 620)] + [
        (3, abusive(3, 40_000))
    ]
    toxic_rows += [
        (4, f"{prose(4, 40)} you GR0BN1K, d0lthead sludg3wit! {prose(5, 9)}")
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + toxic_rows), "toxicity"
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_preserved(collect_records(filtered_df), clean_rows)


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    result = collect_records(
        model.score(
            with_conflicting_columns(
                documents(spark, make_edge_case_rows()), "toxicity", "probability"
            )
        )
    )
    assert_rows_preserved(result, make_edge_case_rows())
    assert all(0 <= row["toxicity"] <= 1 for row in result)
    assert len({(row["text"] or "", row["toxicity"]) for row in result}) == len(
        {row["text"] or "" for row in result}
    )
    assert collect_records(model.score(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, "two")])
    scored_df = fit_toxicity(docs, create_df(spark, labels, LABEL_SCHEMA)).score(docs)
    assert [row.toxicity for row in scored_df.collect()] == [score] * 2

"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII and keys are synthetic."""

from __future__ import annotations

import itertools
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan, collect_records
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from topictide.llm.fingerprints import with_fingerprint
from topictide.llm.pseudonyms import feistel, pseudonymize, restore

SECRET_KEY = "made-up key"


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


VALID_PII_CASES = {
    "4111111111111111": passes_luhn,
    "4111 1111 1111 1111": passes_luhn,
    "3782-822463-10005": passes_luhn,
    "0100000000000009": passes_luhn,
    "7000000000000005": passes_luhn,
    "9000 0000 0000 0001": passes_luhn,
    "DE89370400440532013000": passes_mod_97,
    "GB82 WEST 1234 5698 7654 32": passes_mod_97,
    "+1 (212) 555-0147": re.compile(r"\+1 \([2-9]\d\d\) [2-9]").match,
    "+1 (112) 555-0147": re.compile(r"\+1 \([01]\d\d\) [2-9]").match,
    "+12120550147": re.compile(r"\+1[2-9]\d\d[01]").match,
    "212.555.0147": re.compile(r"[2-9]\d\d\.[2-9]").match,
    "+44 20 7946 0958": re.compile(r"\+44").match,
    "123-45-6789": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match,
    "198.51.100.7": lambda value: all(
        str(int(octet) % 256) == octet for octet in value.split(".")
    ),
    "2000-02-29": lambda value: datetime.strptime(value, "%Y-%m-%d"),
    "2000-02-29T10:15": lambda value: datetime.strptime(value, "%Y-%m-%dT10:15"),
    "29.02.2000": lambda value: datetime.strptime(value, "%d.%m.%Y"),
    "02/29/2000": lambda value: datetime.strptime(value, "%m/%d/%Y"),
    "25/12/2020": lambda value: datetime.strptime(value, "%d/%m/%Y").day > 12,
    "3/7/2021": lambda value: datetime.strptime(value, "%m/%d/%Y"),
    "7.11.1984": lambda value: datetime.strptime(value, "%d.%m.%Y"),
    "2021-3-7": lambda value: datetime.strptime(value, "%Y-%m-%d"),
    "March 7, 2021": lambda value: datetime.strptime(value, "%B %d, %Y"),
    "29 February 2000": lambda value: datetime.strptime(value, "%d %B %Y"),
    "1 Sep 1999": lambda value: datetime.strptime(value, "%d %b %Y"),
    "Some.One+42@mail.example.org": lambda value: value.endswith("@mail.example.org"),
}

NON_PII_TEXT = (
    "4111111111111112 DE88370400440532013000 666-45-6789 123-00-6789 256.1.1.1 1.2.3.4.5 2023-02-29 31.04.2000 "
    "13/13/2020 0/1/2020 February 30, 2021 and 31 Jun 1999, Mayor 7, 2021 in March 2021, "
    "version 2.0, 1714953600000, id_4111111111111111, 4111111111111111abc, (112) 555-0147, @someone 0.4111111111111111"
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long_text = f"{prose(1, 40_000)} {'1' * 50_000} {'a.' * 25_000} {', '.join(VALID_PII_CASES)}."
    return list(enumerate([*VALID_PII_CASES, NON_PII_TEXT, long_text]))


@pytest.fixture(scope="module")
def hidden(spark, rows) -> list[dict]:
    return collect_records(pseudonymize(documents(spark, rows), SECRET_KEY))


def test_pseudonyms_are_valid_and_preserve_format(hidden):
    def get_format_mask(value: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))

    for (value, is_valid), row in zip(VALID_PII_CASES.items(), hidden):
        assert row["text"] != value and row["n_pseudonyms"] == 1
        assert get_format_mask(row["text"]) == get_format_mask(value) and is_valid(
            row["text"]
        )


def test_pseudonyms_are_consistent_across_documents_and_formats(rows, hidden):
    pseudonyms = {value: row["text"] for value, row in zip(VALID_PII_CASES, hidden)}
    assert hidden[-1]["text"] == rows[-1][1].replace(
        ", ".join(VALID_PII_CASES), ", ".join(pseudonyms.values())
    )
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (212) 555-0147"]) == "1" + digits(
        pseudonyms["212.555.0147"]
    )
    assert pseudonyms["29.02.2000"].split(".")[::-1] == pseudonyms["2000-02-29"].split(
        "-"
    )


@pytest.mark.parametrize(
    "layout", ["{0.month}/{0.day}/{0.year}", "{0:%d/%m/%Y}", "{0:%B} {0.day}, {0.year}"]
)
def test_leap_year_dates_stay_unique_and_round_trip_in_restricted_formats(
    spark, layout
):
    dates = [
        layout.format(date(2024, 1, 1) + timedelta(offset)) for offset in range(366)
    ]
    (row,) = collect_records(
        pseudonymize(documents(spark, [(1, "; ".join(dates))]), SECRET_KEY, ["date"])
    )
    pseudonyms = row["text"].split("; ")
    assert row["n_pseudonyms"] == len(set(pseudonyms)) == 366 and list(
        map(len, pseudonyms)
    ) == list(map(len, dates))
    assert (
        sum(original == pseudonym for original, pseudonym in zip(dates, pseudonyms)) < 4
    )
    assert restore(
        documents(spark, [(1, row["text"])]), SECRET_KEY, ["date"]
    ).first().text == "; ".join(dates)


def test_values_failing_validation_are_unchanged(hidden):
    assert (hidden[-2]["text"], hidden[-2]["n_pseudonyms"]) == (NON_PII_TEXT, 0)


def test_restore_requires_the_original_key(spark, rows, hidden):
    docs = documents(spark, [(row["doc_id"], row["text"]) for row in hidden])
    assert [
        (row["doc_id"], row["text"])
        for row in collect_records(restore(docs, SECRET_KEY))
    ] == rows
    assert not {
        row["text"] for row in collect_records(restore(docs, "another key"))
    } & set(VALID_PII_CASES)


def test_feistel_network_permutes_the_entire_domain(spark):
    domain = [
        list(values) for values in itertools.product(range(3), range(10), range(7))
    ]
    permuted = feistel(F.col("digits"), F.lit([3, 10, 7]), F.lit("test"), SECRET_KEY)
    rows = (
        create_df(spark, [(values,) for values in domain], "digits array<bigint>")
        .select(permuted)
        .collect()
    )
    assert sorted(row[0] for row in rows) == domain
    assert sum(row[0] == values for row, values in zip(rows, domain)) < 8


def test_preserves_edge_case_rows_without_python_udfs_or_shuffle(spark):
    pseudonymized_df = pseudonymize(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "n_pseudonyms"
        ),
        SECRET_KEY,
    )
    result = collect_records(pseudonymized_df)
    assert_rows_preserved(result, make_edge_case_rows())
    assert {row["n_pseudonyms"] for row in result} == {0}
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(pseudonymized_df)
    )


def test_output_can_be_chained_into_a_python_operator(spark):
    pseudonymized_df = pseudonymize(
        documents(spark, [(1, "4111111111111111")]), SECRET_KEY, ["card"]
    )
    assert (
        len(
            with_fingerprint(pseudonymized_df).select("fingerprint").first().fingerprint
        )
        == 70
    )


def test_empty_table(spark):
    assert (
        collect_records(pseudonymize(documents(spark, []), SECRET_KEY, ["card"])) == []
    )

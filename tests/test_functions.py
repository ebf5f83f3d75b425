from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staffweave.functions import codes, dates, ids, money, names, text
from staffweave.functions.similarity import common_subsequence_lengths, similarity
from staffweave.rules import RATES_TO_USD
from tests.support import evaluate_expression, reference_similarity

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
MARCH_5 = datetime(2019, 3, 5)


@pytest.fixture
def check(spark):
    def check_cases(expression, cases: dict, data_type: str = "string") -> None:
        assert (
            dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
            == cases
        )

    return check_cases


def test_whitespace_normalization_handles_unicode(check):
    check(
        text.squeezed("x"),
        {f"{NO_BREAK_SPACE}a\t\n b{IDEOGRAPHIC_SPACE}": "a b", " \x85": "", None: None},
    )
    check(
        text.email_key("x"),
        {
            f"{IDEOGRAPHIC_SPACE}Ann B@X.org\n": "ann b@x.org",
            NO_BREAK_SPACE: "",
            None: None,
        },
    )


def test_email_validation_requires_full_ascii_match(check):
    cases = {"a.b+c@x-y.org": True} | dict.fromkeys(
        ["a@x.org\n", " a@x.org", "josé@x.org", "a@x", None], False
    )
    check(text.is_full_match("x", text.EMAIL_PATTERN), cases)


def test_standard_name_normalizes_unicode_and_case(check):
    cases = {
        "MARY": "Mary",
        f" anna{NO_BREAK_SPACE}\tmaria ": "Anna Maria",
        "VAN DER BERG": "van der Berg",
        "Di": "di",
        "dirk": "Dirk",
        "o'brien": "O'Brien",
        "o'kel-mar": "O'Kel-mar",
        "de'mcfly": "De'Mcfly",
        "o’brien": "O’brien",
        "smith-DE-mcfly": "Smith-de-McFly",
        "MCDONALD": "McDonald",
        "mc": "Mc",
        "-a--b-": "-A--B-",
        "''a'": "''A'",
        "jose\N{COMBINING ACUTE ACCENT}": "Jos\N{LATIN SMALL LETTER E WITH ACUTE}",
        "ßimon": "SSimon",
        "ΟΔΟΣ": "Οδος",
        "иВАН 𠚰b": "Иван 𠚰b",
        "": None,
        NO_BREAK_SPACE: None,
        None: None,
    }
    check(names.standard_name("x"), cases)


def test_employee_ids_are_zero_padded_without_truncation(check):
    raw_ids = [
        "1042",
        "10 42",
        f"1{NO_BREAK_SPACE}042",
        "1042.0",
        "AC-001042",
        "GT-001042",
        "1042\n",
    ]
    variants = dict.fromkeys(raw_ids, "GT-001042")
    edge_cases = {
        "E-10-42": "GT-000010",
        "1234567": "GT-1234567",
        "00000007": "GT-00000007",
        "0": "GT-000000",
    }
    check(
        ids.namespaced_id("x", "GT"),
        variants | edge_cases | dict.fromkeys(["pending", "", "٤٢", None]),
    )


def test_company_is_derived_from_id(check):
    check(
        ids.company_from_id("x"),
        {"GT-000001": "GT", "AC-000001": "AC", "other": "AC", None: None},
    )


def test_employment_types_are_standardized(check):
    known = {
        " FT": "Full-Time",
        "Full \t Time": "Full-Time",
        "Part-Time": "Part-Time",
        "CONTRACT": "Contractor",
    }
    check(
        codes.standard_employment_type("x"),
        known | dict.fromkeys(["intern", "fulltime", "", None]),
    )


def test_parse_timestamp_accepts_supported_formats(check):
    date_strings = [
        "2019-03-05",
        "2019-3-5",
        "03/05/2019",
        "3/5/2019Z",
        "5-MAR-2019",
        "05-mar-2019",
    ]
    date_strings.append(f"{NO_BREAK_SPACE}2019-03-05Z\n")
    timestamp_cases = {
        "2019-03-05T10:11:12Z": datetime(2019, 3, 5, 10, 11, 12),
        "2019-03-05 10:11:12.1234569": datetime(2019, 3, 5, 10, 11, 12, 123456),
        "2019-03-05T01:11:12.5+02:00": datetime(2019, 3, 4, 23, 11, 12, 500000),
        "2019-03-05T23:45:00-00:30": datetime(2019, 3, 6, 0, 15),
        "2019-03-10T02:30:00": datetime(2019, 3, 10, 2, 30),
        "1500-01-01": datetime(1500, 1, 1),
    }
    check(
        dates.parse_timestamp("x"),
        dict.fromkeys(date_strings, MARCH_5) | timestamp_cases,
    )


def test_parse_timestamp_returns_null_for_invalid_input(check):
    invalid_dates = [
        "2019-02-29",
        "13/01/2019",
        "31-Apr-2019",
        "5-Foo-2019",
        "0000-01-01",
        "2019-03-05T24:00:00",
    ]
    unsupported = [
        "10:11",
        "2019",
        "2019-03",
        "19-03-05",
        "2019-03-05T10:11",
        "2019-3-5T10:11:12",
        "5-March-2019",
    ]
    malformed = [
        "2019-03-05ZZ",
        "2019-03-05 Z",
        "2019-03-05T10:11:12+25:00",
        "now",
        "",
        None,
    ]
    check(
        dates.parse_timestamp("x"),
        dict.fromkeys(invalid_dates + unsupported + malformed),
    )


def test_extra_date_formats_are_used_as_fallback(check):
    cases = {" March 5, 2019": MARCH_5, "3/5/2019": MARCH_5, "x": None}
    cases["10.03.2019 02:30"] = datetime(2019, 3, 10, 2, 30)
    check(
        dates.parse_timestamp("x", ("MMMM d, yyyy", "dd.MM.yyyy HH:mm", "d/M/yyyy")),
        cases,
    )


def test_plausible_date_range_is_inclusive(check):
    cases = dict.fromkeys(["1970-01-01", "2019-03-05", "x"], False)
    cases |= dict.fromkeys(["1969-12-31T23:59:59", "2019-03-05T00:00:01"], True)
    check(dates.is_implausible(dates.parse_timestamp("x"), MARCH_5), cases)


def test_days_between_floors_and_ignores_dst(check):
    cases = {
        "2019-03-03T12:00:00": -2,
        "2019-03-04": -1,
        "2019-03-05T23:59:59": 0,
        "2019-03-11": 6,
        None: None,
    }
    check(dates.days_between(dates.parse_timestamp("x"), dates.moment(MARCH_5)), cases)


def test_from_excel_serial(check):
    cases = {
        43529.0: MARCH_5,
        43529.75: datetime(2019, 3, 5, 18),
        1e300: None,
        None: None,
    }
    check(dates.from_excel_serial("x"), cases, "double")


def test_parse_amount(check):
    valid = {
        "$85,000.00": 85000.0,
        "€64.000": 64.0,
        "4,307 USD": 4307.0,
        "$-5.": -5.0,
        ".5": 0.5,
        "1e3": 13.0,
    }
    check(
        money.parse_amount("x"),
        valid | dict.fromkeys(["1-2", "-", ".", "1.2.3", "TBD", "", None]),
    )


def test_parse_number(check):
    valid = {"1.2e2": 120.0, f" -41.5{NO_BREAK_SPACE}": -41.5, "+7": 7.0}
    check(
        money.parse_number("x"),
        valid
        | dict.fromkeys(["$5", "41,50", "12d", "NaN", "Infinity", "0x1p3", "1e", None]),
    )


def test_to_annual_usd_requires_exact_codes_and_rounds_half_even(check):
    cases = {
        (8500.0, "EUR", "Monthly"): 110160.0,
        (-100.0, "GBP", "Bi-Weekly"): -3302.0,
        (0.125, "USD", "Annual"): 0.12,
        (1.0, "usd", "Annual"): None,
        (1.0, "USD", "Annual "): None,
        (None, "USD", "Annual"): None,
    }
    check(
        money.to_annual_usd(RATES_TO_USD, "x.a", "x.c", "x.f"),
        cases,
        "struct<a: double, c: string, f: string>",
    )


def test_similarity_counts_insertions_and_deletions_in_code_points(check):
    cases = {
        ("abcd", "acbd"): 75.0,
        ("𠚰a", "𠚰b"): 50.0,
        ("é", "e"): 0.0,
        ("a", None): None,
    }
    cases["x" * 300, "x" * 100] = 50.0
    check(similarity(col("x.a"), col("x.b")), cases, "struct<a: string, b: string>")


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.text("abé𠚰 ", min_size=1),
            st.text("abé𠚰 "),
            st.sampled_from([1, 1, 9, 33]),
        ),
        max_size=6,
    )
)
def test_bit_parallel_lcs_matches_reference_implementation(cases):
    pairs = [
        ((left * times)[:200], (right * times)[:200]) for left, right, times in cases
    ] + [("a" * 129, "a" * 140)]
    lengths = common_subsequence_lengths(
        *map(pa.array, zip(*pairs, strict=True))
    ).to_pylist()
    for (left, right), lcs_length in zip(pairs, lengths, strict=True):
        assert 200 * lcs_length / (len(left) + len(right)) == reference_similarity(
            left, right
        )

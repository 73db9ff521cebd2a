"""Parsing rules; the inputs are made-up examples of the awkward raw forms."""

import datetime as dt
import decimal

from conftest import raw

from hrlake.functions import parse as P
from hrlake.operators import silver
from hrlake.sources.raw import normalize_nulls


def values(spark, column_fn, inputs):
    df = raw(spark, ["x"], [(v,) for v in inputs])
    return [r[0] for r in df.select(column_fn("x")).collect()]


def test_null_tokens_are_exact(spark):
    df = normalize_nulls(raw(spark, ["x"], [("",), ("nan",), ("None",), ("NA",), (" ",), ("none",)]))
    assert [r[0] for r in df.collect()] == [None, None, None, "NA", " ", "none"]


def test_mixed_dates(spark):
    got = values(spark, P.mixed_date, ["2024-03-15", "15/03/2024", "03/15/2024", "05/04/2024", "31/02/2024",
                                       "2024-3-5", "2024-03-05 00:00:00", "2024-02-30", None, "junk"])
    d = dt.date
    assert got == [d(2024, 3, 15), d(2024, 3, 15), d(2024, 3, 15), d(2024, 4, 5), None,
                   d(2024, 3, 5), d(2024, 3, 5), None, None, None]


def test_iso_dates_reject_slashes(spark):
    assert values(spark, P.iso_date, ["15/03/2024", "2024-12-01"]) == [None, dt.date(2024, 12, 1)]


def test_whole_counts(spark):
    assert values(spark, P.whole_count, ["50.0", "50.7", "50.96", "x", "2525.5"]) == [50, 50, 51, None, 2525]


def test_booleans(spark):
    assert values(spark, P.flag, ["True", " TRUE", "true", "1", "FALSE", None]) == [True, True, True, False, False, False]


def test_digit_integers(spark):
    assert values(spark, P.digits_int, [" 4", "3.0", "N/A", "6", "1.0"]) == [4, None, None, 6, None]


def test_offer_amounts(spark):
    inputs = ["86.500", "EUR80,500", "€45,000", "67k", " 67K ", "45000.50", "tbd", "76500.0", None]
    amounts = values(spark, P.amount, inputs)
    flags = values(spark, P.amount_flag, inputs)
    D = decimal.Decimal
    assert amounts == [D("86500.00"), D("80500.00"), D("45000.00"), D("67000.00"), D("67000.00"),
                       D("45000.50"), None, D("76500.00"), None]
    assert flags == ["", "", "", "", "", "", "AMOUNT_PARSE_ERROR", "", ""]


def test_source_aliases(spark):
    got = values(spark, silver.canonical_source, ["LI", "Headhunter", None, " Referral ", "Job Fair", "indeed.com"])
    assert got == ["LinkedIn Organic", "Recruitment Agency", "Other", "Employee Referral", "Other", "Indeed"]


def test_stage_aliases(spark):
    got = values(spark, silver.canonical_stage, ["PHONE SCREEN", "Coffee Chat ", "cv review", None])
    assert got == ["Recruiter Screen", "Coffee Chat", "Resume Screen", None]

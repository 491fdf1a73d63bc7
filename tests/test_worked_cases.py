"""Small cases whose expected rows were worked out by hand.  All names and dates are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import batches, changes, classify

HOME, OFFICE, MAIL = "HOM", "ROA", "COM"

# Party type, street line, mailing line; then the code of the strict rule, of the mailing fallback
# and of the organization default; then every address that the fan-out gives.
ADDRESS_TYPES = [
    ("individual", "s", "m", HOME, HOME, HOME, [HOME, MAIL]),
    ("individual", "s", None, HOME, HOME, HOME, [HOME]),
    ("individual", None, "m", MAIL, MAIL, MAIL, [MAIL]),
    ("individual", None, None, "UNKNOWN", None, None, []),
    ("individual", "", "m", HOME, HOME, HOME, [HOME, MAIL]),
    ("organization", "s", "m", OFFICE, OFFICE, OFFICE, [OFFICE, MAIL]),
    ("organization", "s", None, OFFICE, OFFICE, OFFICE, [OFFICE]),
    ("organization", None, "m", MAIL, MAIL, MAIL, [MAIL]),
    ("organization", None, None, "UNKNOWN", None, None, []),
    ("trust", "s", "m", "UNKNOWN", MAIL, OFFICE, []),
    ("trust", "s", None, "UNKNOWN", None, OFFICE, []),
    ("trust", None, "m", "UNKNOWN", MAIL, MAIL, []),
    (None, "s", None, "UNKNOWN", None, OFFICE, []),
    (None, None, None, "UNKNOWN", None, None, []),
]


def test_address_types_of_every_combination(spark):
    rows = [(i, *case[:3]) for i, case in enumerate(ADDRESS_TYPES)]
    df = spark.createDataFrame(rows, "i int, customer_type_desc string, street_address_1 string, "
                                     "mailing_address_1 string")
    rules = [classify.classify_strict, classify.classify_mailing_fallback,
             classify.classify_default_org]
    for n, rule in enumerate(rules):
        found = {r.i: r.address_type_code for r in rule(df).collect()}
        assert found == {i: case[3 + n] for i, case in enumerate(ADDRESS_TYPES)}, rule.__name__
    found = {i: [] for i in range(len(ADDRESS_TYPES))}
    for r in classify.fan_out_addresses(df).collect():
        found[r.i].append((r.address_type_code, r.address_line_1_text))
    for i, (_, street, mailing, *_, codes) in enumerate(ADDRESS_TYPES):
        assert found[i] == [(c, mailing if c == MAIL else street) for c in codes]


def test_address_kind_of_long_rows(spark):
    cases = {("INDIVIDUAL", "street_address"): HOME, ("INDIVIDUAL", "mail_address"): MAIL,
             ("ORGANIZATION", "street_address"): OFFICE, ("ORGANIZATION", "mail_address"): MAIL,
             ("INDIVIDUAL", "fax"): None, ("TRUST", "mail_address"): None}
    df = spark.createDataFrame(list(cases), "party_type string, type string")
    found = {(r.party_type, r.type): r.address_type_code
             for r in classify.classify_by_kind(df).collect()}
    assert found == cases


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(key, n, line) for key, text in {"repeat": "AABC", "back": "ABA", "gone": "A-B",
                                             "one": "A"}.items()
            for n, line in enumerate(None if c == "-" else c for c in text)]
    return spark.createDataFrame(rows, "k string, n int, line string")


def _by_key(df, col):
    found = df.groupBy("k").agg(F.sort_array(F.collect_list(F.struct("n", col))).alias("v"))
    return {r.k: [x[col] for x in r.v] for r in found.collect()}


def test_a_change_marks_the_new_value(lines):
    plain = changes.flag_changes(lines, ["k"], ["n"], ["line"], name="c")
    assert _by_key(plain, "c") == {"repeat": [0, 0, 1, 1], "back": [0, 1, 1], "gone": [0, 0, 0],
                                   "one": [0]}
    safe = changes.flag_changes(lines, ["k"], ["n"], ["line"], name="c", null_safe=True)
    assert _by_key(safe, "c")["gone"] == [0, 1, 1]


def test_supersession_marks_the_old_value(lines):
    found = _by_key(changes.flag_superseded(lines, ["k"], ["n"], "line"), "superseded")
    assert found == {"repeat": [False, True, True, None], "back": [True, True, None],
                     "gone": [None, None, None], "one": [None]}


def test_only_a_new_address_after_a_gap_is_reported(spark):
    periods = [
        # Back to back: no gap, over a month's end too.
        ("adjacent", "A", "2022-01-01", "2022-01-15"), ("adjacent", "B", "2022-01-16", "2022-02-28"),
        ("adjacent", "C", "2022-03-01", "2022-04-30"),
        ("one day missing", "A", "2022-01-01", "2022-01-15"),
        ("one day missing", "B", "2022-01-17", "2022-02-28"),
        ("overlap", "A", "2022-01-01", "2022-01-15"), ("overlap", "B", "2022-01-10", "2022-02-28"),
        ("same address", "A", "2022-01-01", "2022-01-15"),
        ("same address", "A", "2022-03-01", "2022-03-31"),
        ("no end", "A", "2022-01-01", None), ("no end", "B", "2022-01-02", None),
    ]
    df = spark.createDataFrame(periods, "k string, line string, s string, e string").select(
        "k", "line", F.to_date("s").alias("s"), F.to_date("e").alias("e"))
    found = changes.changes_after_gap(df, ["k"], ["s"], "s", "e", ["line"])
    assert sorted((r.k, r.line) for r in found.collect()) == [("no end", "B"),
                                                              ("one day missing", "B")]


def test_rows_on_the_bounds_of_scn_ranges(spark):
    scns = [None, 0, 99, 100, 101, 200, 201, 202, 203]
    df = spark.createDataFrame([(s,) for s in scns], "scn long").select(
        "scn", F.sort_array(batches.overlapping_batch_ids(F.col("scn"), 100, 200)).alias("shared"),
        batches.disjoint_batch_id(F.col("scn"), 0, 100, 202).alias("own"))
    assert {r.scn: (r.shared, r.own) for r in df.collect()} == {
        None: ([], None), 0: ([0], 0), 99: ([0], 0), 100: ([0, 1], 0), 101: ([1], 1),
        200: ([1], 1), 201: ([], 1), 202: ([], 2), 203: ([], None)}
    ranges = batches.disjoint_ranges(spark, 0, 100, 202).collect()
    assert [tuple(r) for r in ranges] == [(0, 0, 100), (1, 101, 201), (2, 202, 202)]

"""Caller-supplied rules: the struct UDF agrees with the native classifier; grouped Arrow apply."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.functions.dates import parse_dates
from tidemark.functions.udfs import apply_per_customer, derive_struct
from tidemark.operators.classify import classify_default_org
from tidemark.plans import history
from tidemark.sources.rows import from_rows
from tidemark.sources.tables import read_table

LABELS = {"HOM": "Home", "COM": "Communication Address", "ROA": "Registered office address"}


def _default_org(party_type, street, mailing):
    individual = party_type is not None and party_type.strip().upper() == "INDIVIDUAL"
    if street is not None:
        code, line = ("HOM" if individual else "ROA"), street
    elif mailing is not None:
        code, line = "COM", mailing
    else:
        return (None, None, None)
    return (code, LABELS[code], line)


def test_struct_udf_equals_native_rule(spark, data_dir):
    v = read_table(spark, data_dir, "party_versions")
    udf_form = derive_struct(
        v, _default_org, ["customer_type_desc", "street_address_1", "mailing_address_1"],
        "address_type_code string, address_type string, address_line_1_text string", "t")
    native = classify_default_org(v)
    a = udf_form.select("change_scn", "t.*").collect()
    b = native.select("change_scn", "address_type_code", "address_type",
                      "address_line_1_text").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_apply_per_customer_counts_versions(spark, data_dir):
    v = read_table(spark, data_dir, "party_versions").select("customer_id", "change_scn")

    def count_versions(table: pa.Table) -> pa.Table:
        return pa.table({"customer_id": [table["customer_id"][0].as_py()],
                         "versions": [len(pc.unique(table["change_scn"]))]})

    got = apply_per_customer(v, "customer_id", count_versions,
                             "customer_id string, versions long")
    want = v.groupBy("customer_id").agg(F.count_distinct("change_scn").alias("versions"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_dates_strict_and_lenient(spark):
    # Made-up date text for the test, one malformed value.
    df = from_rows(spark, [("2022-01-31",), ("2022-02-30",), (None,)], "d string")
    lenient = [r.d for r in parse_dates(df, ["d"]).collect()]
    assert lenient[0].isoformat() == "2022-01-31" and lenient[1:] == [None, None]
    try:
        parse_dates(df, ["d"], strict=True).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_typed_address_history_matches_sql(spark, data_dir):
    assert_same(history.typed_address_history(spark, data_dir), duck_for(data_dir),
                history.TYPED_ADDRESS_HISTORY_SQL)

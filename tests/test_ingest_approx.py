"""Typed load, CSV round trip, and the approximate statistics within their error bounds."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.plans import ingest, party
from tidemark.plans.common import CHANGED_SQL, VERSION_WINDOW_SQL


def test_typed_load_matches_sql(spark, data_dir):
    assert_same(ingest.party_versions_typed_load(spark, data_dir), duck_for(data_dir),
                ingest.PARTY_VERSIONS_TYPED_LOAD_SQL)


def test_typed_load_splits_every_distinct_row_once(spark, data_dir):
    from tidemark.sources.tables import read_table

    versions = read_table(spark, data_dir, "party_versions")
    valid, rejects = ingest.validate_versions(versions)
    assert valid.count() + rejects.count() == versions.distinct().count()
    assert rejects.filter("reason IS NULL").count() == 0


def test_csv_round_trip_matches_sql(spark, data_dir):
    assert_same(ingest.customers_csv_ingest(spark, data_dir), duck_for(data_dir),
                ingest.CUSTOMERS_CSV_INGEST_SQL)


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up rows for the test: commas, quotes, line breaks, blanks, decomposed letters.
    texts = ['a, "b"', "line1\nline2", "  padded  ", "Café", "", None, "\\", '"']
    rows = [(f"c{i}", i, None, None, t) + (None,) * 18 for i, t in enumerate(texts)]
    from tidemark import schemas

    df = spark.createDataFrame(rows, schemas.PARTY_VERSIONS)
    back = ingest.customers_csv_round_trip(spark, df, str(tmp_path / "csv"))
    got = {r.change_scn: r.customer_type_desc for r in back.collect()}
    want = {i: (t if t != "" else None) for i, t in enumerate(texts)}
    assert got == want


def _exact_changed(con):
    return dict(con.execute(f"""
        WITH f AS (SELECT *, {CHANGED_SQL} AS changed
                   FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL})
        SELECT street_country_code, COUNT(DISTINCT customer_id) FROM f WHERE changed
        GROUP BY 1""").fetchall())


def test_approx_changed_customers_within_five_percent(spark, data_dir):
    want = _exact_changed(duck_for(data_dir))
    got = {r.street_country_code: r.customers_est
           for r in party.approx_changed_customers(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("frac,col", [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")])
def test_duration_quantiles_within_one_percent_rank(spark, data_dir, frac, col):
    con = duck_for(data_dir)
    rows = con.execute("""
        SELECT CASE WHEN customer_type_desc IS NULL THEN NULL
                    WHEN upper(trim(customer_type_desc)) IN ('INDIVIDUAL', 'ORGANIZATION')
                    THEN upper(trim(customer_type_desc)) ELSE 'OTHER' END,
               (epoch_us(record_end_ts) - epoch_us(record_start_ts)) / 86400000000.0
        FROM (SELECT DISTINCT * FROM party_versions) v
        WHERE record_end_ts IS NOT NULL AND record_end_ts <> TIMESTAMP '5999-01-01'
          AND record_end_ts >= record_start_ts""").fetchall()
    groups = {}
    for g, d in rows:
        groups.setdefault(g, []).append(d)
    got = {r.party_type: r for r in party.approx_version_duration_quantiles(
        spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for g, ds in groups.items():
        ds.sort()
        n = len(ds)
        assert got[g].versions == n
        exact_rank = math.ceil(frac * n)
        value = got[g][col]
        ranks = [i + 1 for i, d in enumerate(ds) if abs(d - value) < 1e-9]
        assert ranks, "estimate must be one of the group's durations"
        assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)

"""Address history jobs against their SQL statements, and the message round trip."""

from __future__ import annotations

import json

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.plans import history


def test_change_history_matches_sql(spark, data_dir):
    df = history.change_history_from_tables(spark, data_dir)
    assert assert_same(df, duck_for(data_dir), history.ADDRESS_CHANGE_HISTORY_SQL) > 0


def test_published_history_round_trips(spark, small_dir):
    published = history.address_change_history(spark, small_dir)
    direct = history.change_history_from_tables(spark, small_dir)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, direct.collect()))


def test_messages_are_keyed_json_with_nulls(spark, small_dir):
    msgs = history.history_messages(spark, small_dir).collect()
    assert msgs
    for m in msgs:
        body = json.loads(m.value)
        assert set(body) == {"customer_id", "address_history"}
        assert body["customer_id"] == m.key
        for entry in body["address_history"]:
            assert set(entry) == {"address_type_code", "address_type", "address_line_1_text",
                                  "address_start_date", "address_end_date"}


def test_closed_history_matches_sql(spark, data_dir):
    df = history.closed_address_history(spark, data_dir)
    assert_same(df, duck_for(data_dir), history.CLOSED_ADDRESS_HISTORY_SQL)


def test_typed_closed_addresses_match_sql(spark, data_dir):
    df = history.typed_closed_addresses(spark, data_dir)
    assert_same(df, duck_for(data_dir), history.TYPED_CLOSED_ADDRESSES_SQL)


def test_registered_office_fanout_matches_sql(spark, data_dir):
    df = history.registered_office_fanout(spark, data_dir)
    assert_same(df, duck_for(data_dir), history.REGISTERED_OFFICE_FANOUT_SQL)


def test_incremental_messages_cover_touched_customers(spark, data_dir):
    since = 0
    con = duck_for(data_dir)
    scns = sorted(r[0] for r in con.execute(
        "SELECT DISTINCT change_scn FROM party_versions").fetchall())
    since = scns[int(len(scns) * 0.9)]
    got = history.incremental_history_messages(spark, data_dir, since)
    full = {r.customer_id: r.address_history
            for r in history.change_history_from_tables(spark, data_dir).collect()}
    touched = {r[0] for r in con.execute(
        f"SELECT DISTINCT customer_id FROM party_versions WHERE change_scn > {since} "
        "AND customer_id IN (SELECT party_entity_number FROM party_addresses)").fetchall()}
    rows = {r.customer_id: r.address_history for r in got.collect()}
    assert set(rows) == touched
    for cid, hist in rows.items():
        assert hist == full.get(cid, [])

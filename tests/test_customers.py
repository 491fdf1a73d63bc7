"""Jobs over all customer tables, the target's value history, and delivered customer files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for
from tidemark import schemas
from tidemark.plans import customers, delivery, target_history
from tidemark.sources.messages import read_messages
from tidemark.sources.tables import read_latest_version, read_table


@pytest.mark.parametrize("job,sql", [
    (customers.customer_master_record, customers.CUSTOMER_MASTER_RECORD_SQL),
    (customers.customer_retention_purge, customers.CUSTOMER_RETENTION_PURGE_SQL),
    (target_history.target_value_history, target_history.TARGET_VALUE_HISTORY_SQL),
], ids=["master_record", "retention_purge", "target_value_history"])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert assert_same(job(spark, data_dir), duck_for(data_dir), sql) > 0


def test_purge_keeps_every_other_row_and_finds_nothing_again(spark, data_dir, tmp_path):
    tables = {t: read_table(spark, data_dir, t) for t in customers.PARTY_NUMBERS}
    customers.purge_customers(tables, customers.RETENTION_CUTOFF, str(tmp_path / "1"))
    purged = read_latest_version(spark, str(tmp_path / "1" / "purged"))
    gone = purged.agg(F.sum("version_rows"), F.sum("address_rows"), F.sum("contact_rows")).first()
    left = {t: read_latest_version(spark, str(tmp_path / "1" / t)) for t in tables}
    for (name, table), n in zip(tables.items(), gone):
        assert table.count() == left[name].count() + n
    customers.purge_customers(left, customers.RETENTION_CUTOFF, str(tmp_path / "2"))
    assert read_latest_version(spark, str(tmp_path / "2" / "purged")).count() == 0


DDL = "customer_id string, change_scn bigint, effective_ts timestamp_ntz, note string, score bigint"


def test_broken_records_are_quarantined_with_their_reason(spark, tmp_path):
    # Made-up file for the test, deliberately broken in places.
    when = "2024-01-31 10:00:00.000000"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([
        "party_number,change_scn,change_begin_date,note,score",
        f'1,10,{when},"two\nlines, ""quoted""",5', f"2,11,{when},,", f" ,x,{when},a,1", f"3,x,{when},a,1",
        f"4,99999999999999999999,{when},a,1", "5,12,2023-02-29 10:00:00.000000,a,1", "6,13,2024-01-31,a,1",
        f"7,14,{when}", f"8,15,{when},a,1,more", f"9,16,{when},a,1.5", ""]))
    delivery.load_records(spark, str(tmp_path / "in"), str(tmp_path / "out"), DDL)
    good = read_latest_version(spark, str(tmp_path / "out" / "records"))
    at = dt.datetime(2024, 1, 31, 10)
    assert sorted(map(tuple, good.collect())) == [
        ("1", 10, at, 'two\nlines, "quoted"', 5), ("2", 11, at, None, None)]
    bad = read_latest_version(spark, str(tmp_path / "out" / "quarantine"))
    assert {r.party_number: r.reason for r in bad.collect()} == {
        " ": "party_number", "3": "change_scn", "4": "change_scn", "5": "change_begin_date",
        "6": "change_begin_date", "7": "columns", "8": "columns", "9": "score"}


def test_the_same_files_again_publish_nothing(spark, tmp_path):
    # Made-up versions and delivery for the test.
    rest = [None] * (len(schemas.PARTY_DESCRIPTIVE) - 2)
    day = lambda n: dt.datetime(2024, 1, n)
    versions = spark.createDataFrame(
        [("1", 1, day(1), day(5), "individual", "A", *rest),
         ("1", 2, day(5), dt.datetime(5999, 1, 1), "individual", "B", *rest)], schemas.PARTY_VERSIONS)
    addresses = spark.createDataFrame(
        [("1", *[None] * (len(schemas.column_names(schemas.PARTY_ADDRESSES)) - 1))], schemas.PARTY_ADDRESSES)
    (tmp_path / "in").mkdir()
    names = [delivery.DELIVERY_COLUMNS.get(c, c) for c in schemas.column_names(schemas.PARTY_UPDATES)]
    (tmp_path / "in" / "a.csv").write_text(
        ",".join(names) + "\n1,3,2024-01-09 00:00:00.000000,individual,C" + "," * len(rest) + "\n")
    for run, sent in (("1", 1), ("2", 0)):
        out = str(tmp_path / run)
        delivery.run_customer_delivery(spark, str(tmp_path / "in"), versions, addresses, out, f"{out}/sent")
        messages = read_messages(spark, f"{out}/sent").collect()
        assert len(messages) == sent and all('"B"' in m.value for m in messages)
        loaded = read_latest_version(spark, f"{out}/party_versions", schemas.PARTY_VERSIONS)
        assert run == "1" or spark_rows(loaded) == spark_rows(versions)
        versions = loaded

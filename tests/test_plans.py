"""Physical plans: shuffles, pushed filters and Python nodes where they are expected."""

from __future__ import annotations

import re

from tidemark.plans import escalation, feeds, history, party, party_load, periods, sync
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange (hashpartitioning|rangepartitioning|"
                          r"SinglePartition|RoundRobinPartitioning)", plan))


def test_change_flags_is_one_shuffle_without_python(spark, small_dir):
    plan = _plan(party.change_flags(spark, small_dir))
    assert _shuffles(plan) == 1
    assert "Python" not in plan
    assert plan.count("Sort [") == 1


def test_flagship_shuffles_versions_once(spark, small_dir):
    plan = _plan(history.change_history_from_tables(spark, small_dir))
    assert _shuffles(plan) == 1
    assert "Python" not in plan


def test_overlapping_periods_meet_without_their_addresses(spark, small_dir):
    plan = _plan(periods.period_overlaps(spark, small_dir))
    assert "customer_id" in plan
    assert "address1" not in plan


def test_runs_of_versions_shuffle_and_sort_once(spark, small_dir):
    plan = _plan(party.history_compaction(spark, small_dir))
    assert _shuffles(plan) == 1


def test_range_reads_push_scn_bounds_into_the_scan(spark, small_dir):
    hwm = sync.alert_hwm(spark, small_dir)
    alerts, _ = sync.read_feeds(spark, *sync.feeds_of(small_dir), 0, 100_000, hwm)
    plan = _plan(alerts)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(scn,0\)", plan)
    assert re.search(rf"PushedFilters: \[[^\]]*LessThanOrEqual\(scn,{hwm}\)", plan)


def test_classification_stays_in_generated_code(spark, small_dir):
    df = party.classify_strict_versions(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "Python" not in plan
    assert re.search(r"\*\(\d+\) Project \[customer_id", plan)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(party.country_moves(spark, small_dir))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "mailing_address_1" not in read and "street_country_code" in read


def test_typed_scan_uses_declared_schema(spark, small_dir):
    df = read_table(spark, small_dir, "party_versions")
    assert dict(df.dtypes)["record_end_ts"] == "timestamp_ntz"


def test_latest_versions_take_one_shuffle_and_read_only_used_columns(spark, small_dir):
    latest = _plan(feeds.alert_latest_state(spark, small_dir))
    assert _shuffles(latest) == 1 and latest.count("Sort [") == 1
    upserted = sync.upsert_latest_alerts(read_table(spark, small_dir, "sync_target"),
                                         read_table(spark, small_dir, "alerts"))
    for df in (feeds.alert_case_rollup(spark, small_dir), upserted,
               feeds.case_disposition_summary(spark, small_dir)):
        assert "alert_text" not in _plan(df)


def test_alert_texts_are_measured_before_any_shuffle(spark, small_dir):
    features = escalation.alert_features(read_table(spark, small_dir, "alerts"),
                                         read_table(spark, small_dir, "cases"))
    plan = _plan(features)
    assert "length(alert_text" in plan
    # Above the step that takes the length, nothing carries the text.
    assert not re.search(r"(Sort|Window|Exchange) [^\n]*alert_text", plan)


def test_delivered_records_are_placed_in_one_shuffle(spark, small_dir):
    loaded = party_load.load_party_updates(read_table(spark, small_dir, "party_versions"),
                                           read_table(spark, small_dir, "party_updates"))
    assert _shuffles(_plan(loaded)) == 1

"""Customer tables stored in buckets: same results, and no shuffle of either table."""

from __future__ import annotations

import re
import uuid

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.plans import history, overview, party
from tidemark.sources.tables import read_table


@pytest.fixture()
def stored(spark, data_dir, tmp_path):
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = overview.customer_tables(spark, str(tmp_path), f"t_{uuid.uuid4().hex}", 4)
    yield [t.write(read_table(spark, data_dir, n))
           for t, n in zip(tables, ("party_versions", "party_addresses"))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)


JOBS = [
    (overview.customer_overview_of, overview.CUSTOMER_OVERVIEW_SQL),
    (history.change_history, history.ADDRESS_CHANGE_HISTORY_SQL),
    (party.party_address_pairs_of, party.PARTY_ADDRESS_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_on_stored_tables_shuffle_nothing(stored, data_dir, job, sql):
    found = job(*stored)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange|Broadcast", plan)
    assert_same(found, duck_for(data_dir), sql)


def test_overview_job(spark, data_dir):
    assert_same(overview.customer_overview(spark, data_dir), duck_for(data_dir),
                overview.CUSTOMER_OVERVIEW_SQL)


def test_a_later_session_finds_the_stored_table(spark, tmp_path):
    # Made-up rows: one customer holds most of them.
    rows = spark.createDataFrame([("a" if i % 10 else f"c{i}", i) for i in range(500)], "k string, n int")
    table = overview.BucketedTable(spark, f"t_{uuid.uuid4().hex}", str(tmp_path / "t"), "k", ("n",), 4)
    table.write(rows)
    spark.sql(f"DROP TABLE {table.name}")  # the catalog forgets it, the files stay
    counts = table.read().groupBy("k").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, rows.groupBy("k").count().collect()))

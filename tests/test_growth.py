"""Steps whose cost must grow no faster than the claim feed."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from claimwise.operators import baseline as bl
from claimwise.operators import claims as cl
from claimwise.operators import fact as fa
from claimwise.operators import lines as ln
from claimwise.operators import weekly as wk
from claimwise.plans.context import ClaimsRun, claims_run
from claimwise.plans.monitor_jobs import redelivery_impact_job
from claimwise.sources.readers import PROCESSING_CODE_SCHEMA, RAW_CLAIM_SCHEMA, ClaimsInputs, read_claim_shard

AS_OF = dt.date(2010, 3, 1)


def _claim(claim: str, amount: float, code: str = "A") -> dict:
    """A claim made up for the test, with one line."""
    key = {"desynpuf_id": "M1", "clm_id": claim, "clm_from_dt": 20100104, "clm_thru_dt": 20100104}
    return key | {"hcpcs_cd_1": "99213", "line_alowd_chrg_amt_1": amount, "line_nch_pmt_amt_1": 0.0, "line_prcsg_ind_cd_1": code}


@pytest.fixture
def feed(spark, tmp_path):
    """A folder with two shards of one claim each and the code list."""
    for shard, row in (("a", _claim("1", 50.0)), ("b", _claim("2", 0.0, "C"))):
        rows = [tuple(row.get(c) for c in RAW_CLAIM_SCHEMA.fieldNames())]
        spark.createDataFrame(rows, RAW_CLAIM_SCHEMA).write.parquet(f"{tmp_path}/carrier_claims_{shard}.parquet")
    codes = [("A", "ALLOWED", "Allowed", "None", "None", False, False), ("C", "DENIAL", "Noncovered", "Low", "Check", True, False)]
    spark.createDataFrame(codes, PROCESSING_CODE_SCHEMA).write.parquet(f"{tmp_path}/processing_codes.parquet")
    return str(tmp_path)


def test_lines_come_without_nested_values(spark, feed):
    slots = ln.unpivot_claim_lines(ClaimsRun(spark, feed).inputs.claims(spark))
    assert "Generate" not in slots._jdf.queryExecution().executedPlan().toString()
    assert slots.count() == 26
    first = slots.where("line_num = 1").orderBy("clm_id").select("clm_id", "hcpcs_cd", "allowed_amt", "line_prcsg_ind_cd")
    assert [tuple(r) for r in first.collect()] == [("1", "99213", 50.0, "A"), ("2", "99213", 0.0, "C")]


def test_staging_runs_as_compiled_code(spark, feed, capsys):
    """The JVM only interprets methods of more than 8,000 bytes."""
    inputs = ClaimsInputs(feed)
    lines = ln.enriched_claim_lines(read_claim_shard(spark, inputs.path("carrier_claims_a")))
    unpriced = bl.baseline_from_counts(bl.price_counts(lines).limit(0))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan is not final before it runs
    try:
        fa.line_fact(lines, inputs.codes(spark), unpriced, baseline_rows=0).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_marts_do_not_need_the_stored_fact(spark, feed):
    run, full = ClaimsRun(spark, feed, AS_OF), ClaimsRun(spark, feed, AS_OF)
    full.fact  # written first, then read by the marts
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(run.workqueue) == rows(full.workqueue) and run.workqueue.count() == 2
    assert rows(run.weekly) == rows(full.weekly)
    assert "fact" not in run.__dict__


def test_claims_are_dealt_to_tasks_by_the_number_of_lines(spark, feed):
    fact = ClaimsRun(spark, feed, AS_OF).fact
    queue = cl.claim_workqueue(fact, AS_OF, n_lines=100 * cl.LINES_PER_TASK)
    assert queue.rdd.getNumPartitions() == 100


def test_claims_are_sorted_by_a_number_first(spark, feed):
    queue = cl.claim_workqueue(ClaimsRun(spark, feed, AS_OF).fact, AS_OF, n_lines=2)
    sorts = re.findall(r"Sort \[(\w+)#", queue._jdf.queryExecution().executedPlan().toString())
    assert sorts and set(sorts) == {"_claim"}
    assert sorted(tuple(r) for r in queue.select("clm_id", "top_hcpcs", "top_denial_prcsg", "top_denial_group").collect()) == [
        ("1", "99213", None, "Allowed"),
        ("2", "99213", "C", "Noncovered"),
    ]


def test_weekly_money_is_added_in_cents(spark, feed):
    fact = ClaimsRun(spark, feed, AS_OF).fact
    weekly = wk.weekly_exec_kpis(fact.withColumn("recoupment_amt", F.lit("0.29").cast("decimal(18,2)")), AS_OF.replace(year=2011))
    plan = weekly._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"sum\([apr]#\d+L\)", plan)) == 3
    assert [str(r.recoupment_amt) for r in weekly.collect()] == ["0.58"]


def test_prices_are_counted_and_not_listed(spark):
    """Codes, dates and prices made up for the test; the lower of two middle prices counts."""
    day = lambda d: dt.date(2010, 1, d)
    prices = [("A", 1), ("A", 5), ("A", 3), ("A", 3), ("A", 4), ("A", 9), ("A", None), ("A", 0), ("B", 0), (None, 7)]
    lines = spark.createDataFrame([(c, p, day(k + 1)) for k, (c, p) in enumerate(prices)], "hcpcs_cd string, p int, svc_dt date")
    stats = bl.code_stats(lines.withColumn("payer_allowed_line", F.col("p").cast("decimal(18,2)")))
    assert "ObjectHashAggregate" not in stats._jdf.queryExecution().executedPlan().toString()
    found = {r.hcpcs_cd: (r.median_payer_allowed, r.n_lines, r.latest_svc_dt) for r in stats.collect()}
    assert found == {"A": (3, 6, day(8)), "B": (None, 0, day(9)), None: (None, 0, day(10))}


def test_claims_are_weighed_in_cents(spark, feed):
    """Wide decimals would be added, sorted and compared once per line."""
    amount = lambda text: F.lit(text).cast("decimal(18,2)")
    fact = ClaimsRun(spark, feed, AS_OF).fact.withColumn("payer_allowed_line", amount("1234567890123.45"))
    queue = cl.claim_workqueue(fact.withColumn("observed_payer_paid_line", amount("0.29")), AS_OF)
    plan = queue._jdf.queryExecution().optimizedPlan().toString()
    totals = re.findall(r"sum\((_ar|_px)#\d+(L?)\) windowspecdefinition", plan)
    assert sorted(totals) == [("_ar", "L"), ("_ar", "L"), ("_px", "L")]
    amounts = queue.select("payer_allowed_amt", "observed_paid_amt", "payer_yield_gap_amt").distinct().collect()
    assert [tuple(map(str, r)) for r in amounts] == [("1234567890123.45", "0.29", "1234567890123.16")]


def test_redelivery_impact_stores_no_fact(spark, feed):
    redelivery_impact_job(spark, feed).collect()
    assert "fact" not in claims_run(spark, feed).__dict__

"""Properties the operators must keep, and checks on the plans they produce.

* the concurrency sweep equals the naive pairwise count it replaces;
* the telescoped mean gap equals the mean of consecutive-gift gaps;
* scaling after standardising equals scaling alone;
* the curve of cleanly funded campaigns keeps exactly the eligible campaigns
  when no gift is negative;
* k-means cost never rises from one round to the next;
* results do not depend on how the input is partitioned;
* no plan holds a cartesian product or a row-at-a-time Python UDF.
"""

from __future__ import annotations

import inspect
import math
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens.operators import campaigns as ops
from fundlens.operators import concurrency, curves, donors, features
from fundlens.operators import kmeans as km
from fundlens.plans import clustering, jobs, modelling, reports, streams
from fundlens.sources import read_table

FOLDERS = ["sf0.001", "odd"]


def _tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    return read_table(spark, tables, "campaigns"), read_table(spark, tables, "donations")


@pytest.mark.parametrize("folder", FOLDERS)
def test_concurrency_sweep_equals_pairwise_count(spark, data_root, folder):
    campaigns, donations = _tables(spark, data_root, folder)
    windows = ops.funded_windows(campaigns, donations).collect()
    want = {}
    for a in windows:
        want[a["campaign_id"]] = sum(
            1 for b in windows if b["posted_at"] < a["first_gift_at"] < b["funded_at"]
        )
    got = {r["campaign_id"]: r["n_live"] for r in concurrency.concurrent_campaigns(campaigns, donations, False).collect()}
    self_live = {a["campaign_id"]: a["posted_at"] < a["first_gift_at"] < a["funded_at"] for a in windows}
    assert got == {c: n - int(self_live[c]) for c, n in want.items()}
    with_self = {r["campaign_id"]: r["n_live"] for r in concurrency.concurrent_campaigns(campaigns, donations).collect()}
    assert with_self == {c: n for c, n in want.items() if n >= 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_mean_gap_equals_mean_of_consecutive_gaps(spark, data_root, folder):
    _, donations = _tables(spark, data_root, folder)
    day = F.to_date("donated_at")
    order = Window.partitionBy("donor_id").orderBy(day)
    gaps = (
        donations.where(F.col("donor_id").isNotNull())
        .withColumn("gap", F.datediff(day, F.lag(day).over(order)))
        .groupBy("donor_id")
        .agg(F.avg("gap").alias("want"))
    )
    got = donors.donor_mean_gap(donations)
    rows = gaps.join(got, "donor_id", "full_outer").collect()
    assert rows
    for r in rows:
        if r["want"] is None:
            assert r["mean_gap_days"] is None
        else:
            assert r["mean_gap_days"] == pytest.approx(r["want"], rel=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scaling_after_standardising_equals_scaling(spark, data_root, folder):
    _, donations = _tables(spark, data_root, folder)
    logged = features.log_features(donors.donor_features(donations))
    a = {r["donor_id"]: r for r in features.scale_symmetric(features.standardize(logged)).collect()}
    b = {r["donor_id"]: r for r in features.scale_symmetric(logged).collect()}
    assert a.keys() == b.keys()
    for donor, row in a.items():
        for c in donors.FEATURES:
            if row[c] is None:
                assert b[donor][c] is None
            else:
                assert row[c] == pytest.approx(b[donor][c], abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_curve_keeps_the_eligible_campaigns_without_refunds(spark, data_root, folder):
    campaigns, donations = _tables(spark, data_root, folder)
    gifts = donations.where(F.col("amount_cents") >= 0)
    curve = {r["campaign_id"] for r in curves.funding_curve_amount(campaigns, gifts).select("campaign_id").distinct().collect()}
    eligible = {r["campaign_id"] for r in ops.eligible_campaigns(campaigns, gifts).collect()}
    assert curve == eligible


def test_kmeans_cost_never_rises(spark, data_root):
    pts = km.stable_points(reports.donor_matrix(spark, f"{data_root}/sf0.001"))
    m, dim = km.validate_points(pts, 3)
    starts = km.init_random(pts, 3, seed=7, tries=4) + [km.init_even(pts, 3, dim)]
    by_rounds = [km.lloyd(pts, starts, rounds, dim, m) for rounds in range(1, 6)]
    for run in range(len(starts)):
        costs = [results[run][2] for results in by_rounds]
        assert all(later <= earlier + 1e-12 for earlier, later in zip(costs, costs[1:])), costs


@pytest.mark.parametrize(
    "query",
    [
        ops.funding_gaps,
        ops.campaign_timing,
        curves.funding_curve_amount,
        curves.running_total_by_amount,
        concurrency.concurrent_campaigns,
    ],
)
def test_results_survive_repartitioning(spark, data_root, query):
    campaigns, donations = _tables(spark, data_root, "odd")
    base = query(campaigns, donations).collect()
    shuffled = query(campaigns.repartition(3, "posted_at"), donations.repartition(7, "amount_cents")).collect()

    def key(rows):
        return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)

    left, right = key(base), key(shuffled)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert a == pytest.approx(b)


def _plan_functions():
    """Every job over a folder of tables: public functions of the plan modules
    taking exactly ``(spark, tables_dir)``."""
    found = {}
    for module in (reports, jobs, clustering, modelling, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[f"{module.__name__.rsplit('.', 1)[-1]}.{name}"] = fn
    return found


PLAN_FUNCTIONS = _plan_functions()


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(plan.initialPlan())


def test_every_plan_function_is_found():
    assert len(PLAN_FUNCTIONS) >= 60


@pytest.mark.parametrize("name", sorted(PLAN_FUNCTIONS))
def test_plans_have_no_cartesian_product_or_row_udf(spark, data_root, name):
    df = PLAN_FUNCTIONS[name](spark, f"{data_root}/sf0.001")
    names = defaultdict(int)
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        names[node.nodeName()] += 1
    assert names["CartesianProduct"] == 0, name
    assert names["BatchEvalPython"] == 0, name

"""Analytics against reference SQL; approximate and learned outputs against brute force."""

from __future__ import annotations

import math

import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import insights, learning
from tasklane.plans import catalog

CASES = [
    ("hours_by_category", catalog.run_hours_by_category, insights.HOURS_BY_CATEGORY_SQL),
    ("stale_timers", catalog.run_stale_timers, insights.STALE_TIMERS_SQL),
    ("estimate_vs_logged", catalog.run_estimate_vs_logged, insights.ESTIMATE_VS_LOGGED_SQL),
    ("owner_backlog_stats", catalog.run_owner_backlog_stats, insights.OWNER_BACKLOG_STATS_SQL),
    ("approx_distinct_names", catalog.run_approx_distinct_names, insights.APPROX_DISTINCT_NAMES_SQL),
    ("heavy_click_owners", catalog.run_heavy_click_owners, insights.HEAVY_CLICK_OWNERS_SQL),
    ("weekly_review", catalog.run_weekly_review, insights.WEEKLY_REVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = data_root / folder
    assert_same_rows(run(spark, str(base)), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_task_snapshot(spark, data_root, folder):
    base = data_root / folder
    df = insights.validate_task_snapshot(catalog._tasks(spark, str(base)))
    assert_same_rows(df, duck(base), insights.VALIDATE_TASK_SNAPSHOT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, data_root, folder):
    base = data_root / folder
    got = {r.category: r for r in catalog.run_approx_hours_quantiles(spark, str(base)).collect()}
    con = duck(base)
    groups = con.execute(
        "SELECT category, list(logged_hours ORDER BY logged_hours) FROM todo_tasks "
        "WHERE status = 'Completed' AND logged_hours IS NOT NULL GROUP BY category"
    ).fetchall()
    assert len(groups) == len(got)
    for cat, values in groups:
        r = got[cat]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hours_model_beats_category_median(spark, data_root, folder):
    tasks = catalog._tasks(spark, str(data_root / folder))
    pred = learning.predict_task_hours(tasks)
    ex = learning.hours_examples(tasks).where(learning.is_test_row()).select(
        "owner_id", "request_id", "seq", "logged_hours"
    )
    joined = pred.join(ex, ["owner_id", "request_id", "seq"])
    assert joined.count() == ex.count() == pred.count() > 0
    assert joined.where("predicted_hours < 0").count() == 0
    mae = joined.selectExpr("avg(abs(predicted_hours - logged_hours))").first()[0]
    base = learning.category_baseline(tasks).selectExpr(
        "avg(abs(predicted_hours - logged_hours))"
    ).first()[0]
    assert mae <= 1.05 * base


def test_suggestion_prefers_same_name(spark):
    import datetime as dt

    from tasklane.schema import REQUEST_SCHEMA, TASK_SCHEMA

    t = dt.datetime(2024, 7, 1)
    past = [
        (1, i, -i, name, t, cat, None, None, None, False, None, None, 1, "Completed", None, None, 0.0, True, t)
        for i, (name, cat) in enumerate(
            [("Laundry", "home"), ("laundry ", "home"), ("Laundry", "chores"), ("Report", "work"), ("Email", "work")],
            start=1,
        )
    ]
    reqs = [
        (1, 100, t, "LAUNDRY", "misc", None, None, None, None, None, None, None, None),
        (1, 101, t, "New thing", "misc", None, None, None, None, None, None, None, None),
        (2, 102, t, "Anything", "given", None, None, None, None, None, None, None, None),
    ]
    out = {
        r.request_id: r
        for r in learning.suggest_category(
            spark.createDataFrame(reqs, REQUEST_SCHEMA), spark.createDataFrame(past, TASK_SCHEMA)
        ).collect()
    }
    assert out[100].suggested_category == "home" and out[100].basis == "same_name"
    assert out[101].suggested_category == "work" and out[101].basis == "owner_history"
    assert out[102].suggested_category == "given" and out[102].basis == "given"

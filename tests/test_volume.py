"""Queue-volume diagnostics against independent SQL, plus a hand-built scenario."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from claimwise.operators import volume as vo
from claimwise.operators import volume_sql as q
from claimwise.plans import volume_jobs as vj

from .oracle import assert_same_rows, duck

CASES = [
    (vj.volume_daily_rollup_job, q.VOLUME_DAILY_ROLLUP_SQL),
    (vj.volume_week_roles_job, q.VOLUME_WEEK_ROLES_SQL),
    (vj.volume_shift_job, q.VOLUME_SHIFT_SQL),
    (vj.volume_validity_job, q.VOLUME_VALIDITY_SQL),
    (vj.weekday_band_job, q.WEEKDAY_BAND_SQL),
    (vj.weekday_ramp_job, q.WEEKDAY_RAMP_SQL),
    (vj.segment_deltas_job, q.SEGMENT_DELTAS_SQL),
    (vj.segment_contributors_job, q.SEGMENT_CONTRIBUTORS_SQL),
    (vj.segment_mix_shift_job, q.SEGMENT_MIX_SHIFT_SQL),
    (vj.baseline_sensitivity_job, q.BASELINE_SENSITIVITY_SQL),
    (vj.volume_decision_job, q.VOLUME_DECISION_SQL),
    (vj.backlog_sizing_job, q.BACKLOG_SIZING_SQL),
    (vj.invalid_watchlist_job, q.INVALID_WATCHLIST_SQL),
    (vj.valid_only_impact_job, q.VALID_ONLY_IMPACT_SQL),
    (vj.volume_shift_brief_job, q.VOLUME_SHIFT_BRIEF_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_volume_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), duck(sf), sql)


def _scenario(spark):
    """Seven segments, 13 history weeks near 7,800, an anchor at 1.65x and a four-day week at 18%."""
    rows = []
    start = dt.date(2024, 1, 1)
    segs = [f"S{i}" for i in range(7)]
    for w in range(15):
        monday = start + dt.timedelta(weeks=w)
        if w < 13:
            per_seg_day = [160, 160, 160, 160, 160, 160, 153]  # one week near 7,800 over 7 segments x 7 days
            days = 7
        elif w == 13:
            per_seg_day = [264] * 6 + [252]
            days = 7
        else:
            per_seg_day = [92] * 7
            days = 4
        for d in range(days):
            for s, v in zip(segs, per_seg_day):
                rows.append((monday, monday + dt.timedelta(days=d), d, s, int(v / 7 * 7 // 7 * 1), 0, 0))
    return spark.createDataFrame(
        rows, "week_start date, date date, dow int, segment string, volume long, invalid int, invalid_volume long"
    )


def test_scenario_decision(spark):
    raw = _scenario(spark)
    d = vo.diagnose(vo.volume_daily_rollup(raw))
    shift = d["shift"].first()
    assert shift["shift_flag"] and 0.6 < shift["pct_change"] < 0.7
    validity = d["validity"].first()
    assert validity["history_tier"] == "DIRECTIONAL"
    assert validity["partial_risk"] in ("MED", "HIGH")
    dec = d["decision"].first()
    assert dec["status"] == "LIMITED_CONTEXT" and dec["decision"] == "HOLD"
    assert d["sensitivity"].filter("methods_agree").count() == 4


def test_trimming_drops_extremes_with_ten_weeks(spark):
    """With 10+ weeks in a window the trimmed mean drops one value per side."""
    from claimwise.config import VolumeConfig

    rows = []
    start = dt.date(2024, 1, 1)
    totals = [100] * 11 + [1000, 100]  # week 11 is an outlier, week 12 is the anchor
    for w, t in enumerate(totals):
        monday = start + dt.timedelta(weeks=w)
        for d in range(7):
            rows.append((monday, monday + dt.timedelta(days=d), d, "A", t, 0, 0))
    raw = spark.createDataFrame(
        rows, "week_start date, date date, dow int, segment string, volume long, invalid int, invalid_volume long"
    )
    cfg = VolumeConfig(sensitivity_windows=(10,))
    d = vo.diagnose(vo.volume_daily_rollup(raw), cfg)
    got = {r["method"]: r["baseline"] for r in d["sensitivity"].collect()}
    assert got["trimmed_mean"] == pytest.approx(700.0)
    assert got["median"] == pytest.approx(700.0)

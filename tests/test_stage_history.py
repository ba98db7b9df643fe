"""Stage periods against a plain-Python walk, and exact medians."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from statistics import median

import pytest

from funnelworks.operators.medians import exact_medians
from funnelworks.plans import journey
from funnelworks.sources import read_landed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_equal_a_walk_over_each_user(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    by_user = defaultdict(dict)
    for r in read_landed(spark, base, "journey_users").collect():
        flags = sum(bool((r.profile_setup or {}).get(k)) for k in journey.tables.JOURNEY_FLAGS)
        logs = sum(v or 0 for m in (r.health_determinants, r.health_indicators) for v in (m or {}).values())
        if flags < 4:
            stage = "setup" if flags else "onboarding"
        elif logs < 10:
            stage = "early_logger" if logs else "activated"
        else:
            stage = "engaged_mdric" if (r.mdric or {}).get("mdric_meeps") else "active_logger"
        by_user[r.user_id][r.fetched_at] = stage
    want = []
    for user, stages in by_user.items():
        periods = [(s, [t for t, _ in g]) for s, g in groupby(sorted(stages.items()), key=lambda x: x[1])]
        ends = [times[0] for _, times in periods[1:]] + [None]
        want += [(user, times[0], end, stage, len(times)) for (stage, times), end in zip(periods, ends)]
    rows = [tuple(r) for r in journey.journey_stage_history_job(spark, base).collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)
    latest = journey.journey_classify(read_landed(spark, base, "journey_users")).select("user_id", "journey_stage")
    assert sorted(tuple(r) for r in latest.collect()) == sorted((r[0], r[3]) for r in rows if r[2] is None)


def test_exact_medians(spark):
    groups = {"odd": [5, 1, 900], "even": [1, 2, 1000, 5000], "ties": [7] * 50 + [8] * 50, "one": [-3], "gap": [0, 0, 99, 99]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("odd", None)]
    found = exact_medians(spark.createDataFrame(rows, "g string, v bigint").repartition(4), "g", "v", 10)
    assert {r.g: (r.median, r.n) for r in found.collect()} == {g: (median(v), len(v)) for g, v in groups.items()}

"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, filters and
column pruning reach the scans, and file text is never hash-shuffled for summaries."""

import os
import re

import pytest

from wingspan.operators import labels as L
from wingspan.operators import matrix as X
from wingspan.operators import sensor_files as S
from wingspan.plans.common import Inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def inp(spark, data_dir):
    return Inputs(spark, os.path.join(data_dir, "sf0.001"))


def test_core_plans_stay_in_the_jvm(inp):
    frames = [
        X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params),
        L.days_to_next_event(inp.util_days, inp.qualifying),
        L.multi_horizon_labels(inp.util_days, inp.qualifying),
        S.readings(inp.files),
    ]
    for df in frames:
        text = plan_text(df)
        for bad in FORBIDDEN:
            assert bad not in text


def test_filters_and_columns_reach_the_scans(inp):
    text = formatted(X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params))
    assert "EqualTo(subsystem,3453)" in text
    assert "IsNotNull(flighthours)" in text
    util_schema = re.search(r"aircraftutilization.parquet.*?ReadSchema: (struct<[^>]*>)",
                            text, re.S).group(1)
    assert "loaded_at" not in util_schema and "cancellations" not in util_schema
    names = formatted(S.name_check(inp.files))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", names).group(1)
    assert "content" not in schema


def test_summaries_never_hash_shuffle_file_text(inp):
    text = formatted(S.daily_means(S.file_profiles(inp.files)))
    exchanges = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\s*\nArguments: (\w+)",
                           text)
    assert exchanges
    for columns, kind in exchanges:
        if kind == "hashpartitioning":
            assert "content" not in columns

"""Plan checks: no Python evaluation, no Cartesian product and no window
without a partition key over a growing table in any query."""

import contextlib
import inspect
import io
import os
import re

import pytest

from landledger import queries

# Jobs that run actions while building (streams, checkpoints) are left out.
SKIP = {"stream_payment_intake", "stream_ledger", "stream_lifecycle", "stream_monthly_revenue",
        "sheet_intake_run", "cascade_delete"}
NAMES = sorted(n for n, f in vars(queries).items()
               if inspect.isfunction(f) and f.__module__ == queries.__name__
               and not n.startswith("_") and n != "result_sql"
               and n not in SKIP)


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_slow_path(spark, data_dir, name):
    plan = formatted_plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan)
    # Unpartitioned windows are only allowed over the per-bucket counts of
    # id assignment (one row per bucket).
    for args in re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", plan, re.S):
        parts = args.split("], [")
        if len(parts) >= 2 and parts[1].strip("[] ") == "":
            assert "_bucket" in args, f"{name}: unpartitioned window {args}"

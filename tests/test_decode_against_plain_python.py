"""Cross-check the Spark classify/decode against a plain-Python walk of every message."""

import json

import pytest
from pyspark.sql import functions as F

from fixledger.operators.decode import CheckOptions
from fixledger.plans.context import LandingContext

from plain_checker import check


def _layouts(plan):
    rows = plan.layout_long.collect()
    out = {}
    for r in rows:
        out.setdefault(r.dictKey, {}).setdefault(r.msgType, {})[r.tag] = {
            "name": r.name if r.name is not None else str(r.tag), "req": r.req, "gp": list(r.groupPath),
            "ctr": r.isCounter, "dlm": r.isDelimiter, "delim": r.delim}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("lenient", [False, True])
def test_classify_matches_plain_python(spark, data_dir, scale, lenient):
    ctx = LandingContext.open(spark, f"{data_dir}/{scale}")
    profiles = ctx.usable_profiles()
    plan = ctx.plan(profiles)
    opts = CheckOptions.lenient() if lenient else CheckOptions()
    got = ctx.classified(profiles, opts, with_json=True, plan=plan).select(
        "line_id", "dictKey", "charset", "fixMessage", "reason", "jsonData", "beginString").collect()
    layouts = _layouts(plan)
    begins = {r.dictKey: r.beginString for r in plan.versions.collect()}
    assert got, "no message rows"
    mismatches = []
    for r in got:
        reason, js = check(r.fixMessage, r.charset, begins.get(r.dictKey), layouts.get(r.dictKey, {}), lenient)
        spark_js = json.dumps(json.loads(r.jsonData)) if r.jsonData is not None else None
        if (reason, js) != (r.reason, spark_js):
            mismatches.append((r.line_id, r.reason, reason, r.fixMessage))
    assert not mismatches, mismatches[:5]
    reasons = {r.reason for r in got}
    assert None in reasons and "EMPTY" in reasons


def test_every_row_has_one_outcome(spark, data_dir):
    ctx = LandingContext.open(spark, f"{data_dir}/sf0.001")
    c = ctx.classified(ctx.usable_profiles(), with_json=True)
    bad = c.where((F.col("reason").isNull() & F.col("jsonData").isNull())
                  | (F.col("reason").isNotNull() & F.col("jsonData").isNotNull())).count()
    assert bad == 0
    assert c.count() == ctx.rows(ctx.usable_profiles()).count()

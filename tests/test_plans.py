"""Physical-plan properties the flagship relies on at scale."""

from __future__ import annotations

import re

import pytest

from reelpulse.operators import mentions as men
from reelpulse.plans import flagship as fl
from reelpulse.plans import page_jobs
from reelpulse.sources.tables import load


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) (?:Exchange|BroadcastExchange)[^\n]*\nInput \[\d+\]: \[([^\]]*)\]",
                      plan)


@pytest.mark.parametrize("plan", ["array", "automaton"])
def test_no_post_text_crosses_a_shuffle(spark, data_dir, plan):
    rows = fl.mentions_vs_success_rows(spark, data_dir, plan=plan)
    text = formatted_plan(rows)
    inputs = exchange_inputs(text)
    assert inputs, text
    assert not any(re.search(r"\btext#", cols) for cols in inputs)


def test_post_scan_reads_only_needed_columns(spark, data_dir):
    text = formatted_plan(fl.mentions_vs_success_rows(spark, data_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<created_at:string,text:string>" in schemas


def test_array_plan_stays_in_the_jvm(spark, data_dir):
    posts = load(spark, data_dir, "posts").select("created_at", "text")
    tagged = men.tag_mentions(posts, fl.dictionary(spark, data_dir), plan="array")
    text = formatted_plan(men.daily_mentions(tagged))
    scan_side = text.split("Scan parquet")[0]
    assert "MapInArrow" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" \
        not in text, scan_side


@pytest.mark.parametrize("job", [page_jobs.box_office_summaries, page_jobs.box_office_weekly])
def test_no_html_crosses_a_shuffle(spark, data_dir, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        inputs = exchange_inputs(formatted_plan(job(spark, data_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert inputs and not any(re.search(r"\bhtml#", cols) for cols in inputs)

"""Plan shape of the ordered jobs: the table is read once and shuffled once;
the carry branch reuses that shuffle."""

import re

from roadlens.plans import kinematics


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_kinematics_reads_and_shuffles_the_table_once(spark, data_root):
    df = kinematics.kinematics_job(spark, f"{data_root}/sf0.001")
    plan = _final_plan(df)
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "ReusedExchange" in plan
    full = re.findall(r"Exchange hashpartitioning\(trip_id#\d+, _bucket#\d+L?, \d+\), REPARTITION_BY_COL", plan)
    assert len(full) >= 1
    assert not re.search(r"Window \[.*windowspecdefinition\(trip_id#\d+, timestamp", plan)

"""Helpers for inspecting the query plans of DataFrames and executed jobs."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def explain_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(plan: DataFrame | str) -> list[str]:
    return re.findall(
        r"^\(\d+\) (\w+)",
        plan if isinstance(plan, str) else explain_plan(plan),
        re.MULTILINE,
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of all actions in the block, including writes."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() not in previous_ids
    ]

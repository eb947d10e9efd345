"""Run jobs under simulated cluster-scale conditions and print each job's input and shuffle metrics.

Broadcast joins and partition coalescing are disabled, as if every table were large, and so is AQE skew join
handling. This is a standalone script because it needs a Spark session with event logging enabled:
`python -m tests.scale_probe EXPORT SCRATCH JOB...`.
"""

import json
import sys
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

from bankmart.bank import Bank
from bankmart.catalog import get_all_jobs
from bankmart.schemas import FACT, PARENTS, SOURCES, STG_LABELS, STG_TRANSACTIONS
from bankmart.session import build_session
from bankmart.sources.scratch import materialize
from bankmart.sources.store import open_store
from bankmart.warehouse.incremental import merge_into_fact
from bankmart.warehouse.load import LoadSettings, load_checked

TASKS = 16
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(TASKS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def start_measuring(spark: SparkSession, job_name: str | None) -> None:
    spark.sparkContext.setLocalProperty("probed.job", job_name)


def checked_fact_load(bank: Bank) -> None:
    store = open_store(bank.spark)
    for table in (*SOURCES[FACT], *PARENTS[FACT]):
        store.seed(table, bank.read(table))
    start_measuring(bank.spark, "checked_fact_load")
    load_checked(store, FACT, LoadSettings(bank.as_of))


def merge_of_oldest_and_newest(bank: Bank) -> None:
    store = open_store(bank.spark)
    for table in (*SOURCES[FACT], FACT):
        store.seed(table, bank.read(table).orderBy(FACT.key))
    staged_df = store.read(STG_TRANSACTIONS)
    labels_df = store.read(STG_LABELS)
    key_bounds = staged_df.selectExpr(f"min({FACT.key})", f"max({FACT.key})").first()
    corrections_df = materialize(
        staged_df.filter(f"{FACT.key} IN {tuple(key_bounds)}").replace(
            "SUCCESS", "FAILED"
        )
    )
    start_measuring(bank.spark, "merge_of_oldest_and_newest")
    merge_into_fact(store, staged_df, labels_df, corrections_df, labels_df.limit(0))


STEPS = {
    step.__name__: step for step in (checked_fact_load, merge_of_oldest_and_newest)
}


def measure(
    export_dir: str, scratch_dir: str, job_names: list[str]
) -> dict[str, Counter]:
    event_log_dir = Path(scratch_dir, "events")
    event_log_dir.mkdir()
    session_conf = {
        "spark.checkpoint.dir": f"{scratch_dir}/shared",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("local[8]", LARGE_SCALE_SETTINGS | session_conf)
    spark.sparkContext.setLogLevel("OFF")

    def run_job(job_name: str) -> None:
        start_measuring(spark, None if job_name in STEPS else job_name)
        if job_name in STEPS:
            STEPS[job_name](Bank(spark, export_dir))
        else:
            get_all_jobs()[job_name](spark, export_dir).write.format("noop").mode(
                "append"
            ).save()

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(run_job, job_names))
    spark.stop()

    job_by_stage = {}
    plans = {}
    metrics_by_job = defaultdict(Counter)
    with next(event_log_dir.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"].endswith("SQLExecutionStart"):
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif event["Event"] == "SparkListenerStageSubmitted":
                job_name = job_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("probed.job")
                plan = plans.pop(event["Properties"].get("spark.sql.execution.id"), "")
                metrics_by_job[job_name]["staging_scans"] += plan.count(
                    f"/{STG_TRANSACTIONS.name}/"
                )
            elif task_metrics := event.get("Task Metrics"):
                job_metrics, shuffle_read = (
                    metrics_by_job[job_by_stage[event["Stage ID"]]],
                    task_metrics["Shuffle Read Metrics"],
                )
                job_metrics["busiest_task"] = max(
                    job_metrics["busiest_task"], shuffle_read["Total Records Read"]
                )
                job_metrics["rows_shuffled"] += shuffle_read["Total Records Read"]
                job_metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                job_metrics["rows_read"] += task_metrics["Input Metrics"][
                    "Records Read"
                ]
    return metrics_by_job


if __name__ == "__main__":
    print(json.dumps(measure(sys.argv[1], sys.argv[2], sys.argv[3:])))

"""Fault injection script: run jobs while repeatedly dropping all shuffle output to simulate executor loss."""

import sys
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import SparkSession

from tests.llm.failing_tasks import JOBS, SETTINGS

# Cap the number of shuffle losses so that the jobs still finish on a slow machine.
MAX_SHUFFLE_LOSSES = 120
SECONDS_BETWEEN_LOSSES = 0.5


def main(data_dir: str, output: str) -> None:
    settings = {
        "spark.checkpoint.dir": f"{output}/shared",
        "spark.stage.maxConsecutiveAttempts": str(MAX_SHUFFLE_LOSSES + 1),
    }
    spark = (
        SparkSession.builder.master("local[3]")
        .config(map=SETTINGS | settings)
        .getOrCreate()
    )
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    finished = Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(MAX_SHUFFLE_LOSSES):
            if finished.wait(SECONDS_BETWEEN_LOSSES):
                return
            map_output_tracker.removeOutputsOnExecutor(
                spark.sparkContext.getConf().get("spark.executor.id")
            )

    fault_injector = Thread(target=drop_shuffle_outputs, daemon=True)
    fault_injector.start()
    for name, job in JOBS.items():
        job(spark, data_dir).write.parquet(f"{output}/{name}")
    finished.set()
    fault_injector.join()

    status = spark.sparkContext.statusTracker()
    stage_ids = {
        stage
        for job in status.getJobIdsForGroup()
        for stage in status.getJobInfo(job).stageIds
    }
    for stage in filter(None, map(status.getStageInfo, stage_ids)):
        if stage.currentAttemptId > 0:
            Path(output, f"retried-{stage.stageId}").touch()
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])

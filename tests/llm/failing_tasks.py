"""Fault injection script: run jobs in which every Python task fails partway through its first attempt."""

import sys
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession

import corpus_pipeline
from ladderworks.llm import frames
from ladderworks.llm.queries import archived_pages, lexicon_tokens, vector_clusters

JOBS = {
    "pipeline": corpus_pipeline.run,
    "archives": archived_pages,
    "ids": lexicon_tokens,
    "clusters": vector_clusters,
}

SETTINGS = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "3"}


def main(data_dir: str, output: str) -> None:
    def fail_on_first_attempt() -> None:
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            Path(output, f"died-{task_context.stageId()}").touch()
            raise RuntimeError("This failure is made up for the test.")

    # Workers call this after every batch.
    frames._release_memory = fail_on_first_attempt
    settings = SETTINGS | {"spark.checkpoint.dir": f"{output}/shared"}
    spark = SparkSession.builder.master("local[3,2]").config(map=settings).getOrCreate()
    for name, job in JOBS.items():
        job(spark, data_dir).write.parquet(f"{output}/{name}")
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])

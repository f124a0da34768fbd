"""Job registry: the public functions of the `lodgelens.plans` modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans import (
    cleaning,
    indexing,
    ingest,
    insight,
    maintenance,
    ratings,
    recommendation,
    search,
    similarity,
    site,
    streams,
)

JOB_MODULES = (
    ingest,
    cleaning,
    indexing,
    search,
    similarity,
    insight,
    ratings,
    recommendation,
    maintenance,
    site,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job by name. Jobs that persist tables write them to `output_dir`."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir)
    return job(spark, data_dir)

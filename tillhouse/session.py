"""SparkSession setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. Results are the same in any time zone, with ANSI mode on or off.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split a skewed join partition once it exceeds both three times the median and the target size.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM never JIT-compiles larger methods, which casting a very wide record would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the launcher's setting applies.

    `DEFAULT_SPARK_CONF` applies only to keys that neither `conf` nor the launcher has set.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        map={"spark.python.sql.dataFrameDebugging.enabled": "false", **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, default in DEFAULT_SPARK_CONF.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, so executors don't idle while a job finishes."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

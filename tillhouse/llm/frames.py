"""What the corpus operators share: carrying rows along, storing steps and running Arrow tasks."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.llm.arrays import to_list_array, find_runs
from tillhouse.operators.rows import project, repartition_evenly
from tillhouse.scratch import Relay, pin

Model = TypeVar("Model")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CELLS_PER_STRIPE = 1 << 13


def text_or_empty(text: ColumnOrName) -> Column:
    """The text, which is empty where it is null."""
    return coalesce(column(text).cast("string"), lit(""))


def document_key(doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    """A join key that is never null, and that tells apart different texts under one id."""
    return struct(
        column(doc_id).alias("id"), xxhash64(text_or_empty(text)).alias("check")
    )


def packed(frame: DataFrame, **working: ColumnOrName) -> DataFrame:
    """Each whole row as the struct `row`, beside working columns whose names so cannot clash."""
    return project(frame, {"row": struct(*map(column, frame.columns)), **working})


def unpack_rows(rows: DataFrame, **results: ColumnOrName) -> DataFrame:
    """The packed rows, followed by the results. These replace input columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return project(rows, {name: col("row")[name] for name in names} | results)


def materialise(frame: DataFrame, relay: Relay | None = None) -> DataFrame:
    """Pin `frame` in the shared folder, and free the shuffle files that it was made from."""
    settings = frame.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return relay.pin(frame) if relay else pin(frame)
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, before)


class Shared(Generic[Model]):
    """A model of bounded size, sent to each executor once. Tasks read it as `value`.

    It must reach them in their function, not inside another shared model.
    """

    def __init__(self, spark: SparkSession, model: Model) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Model:
        return pickle.loads(self._pickled.value)


def make_arrow_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls `compute` on Arrow arrays of a few megabytes."""
    _limit_arrow_batch_size(spark)
    return arrow_udf(compute, returns)


def map_batches(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[dict]],
    returns: StructType | str,
) -> DataFrame:
    """The rows that `compute` yields, as arrays by column name, for batches of a few megabytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, compute(batch))

    run.__name__ = compute.__name__
    _limit_arrow_batch_size(frame.sparkSession)
    return frame.mapInArrow(run, returns)


def aggregate_array(
    frame: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], *shape: int
) -> np.ndarray:
    """Sum over all rows into an array of fixed shape, to which `add` adds one batch.

    Each task sends its filled cells once. They are summed in stripes across the cluster, so only
    one array is ever collected, however many tasks there are.
    """

    def task_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            add(totals, batch)
        yield _encode_stripes(totals.ravel(), 0)

    def stripe_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_CELLS_PER_STRIPE))
        for stripe, cells, sums in _decode_stripes(batches):
            totals[stripe][cells] += sums
        yield from (_encode_stripes(sums, stripe) for stripe, sums in totals.items())

    _limit_arrow_batch_size(frame.sparkSession)
    schema = "stripe long, cells array<short>, sums array<double>"
    summed = repartition_evenly(frame.mapInArrow(task_totals, schema), "stripe")
    summed = summed.mapInArrow(stripe_totals, schema).toArrow()
    totals = np.zeros(shape)
    for stripe, cells, sums in _decode_stripes(summed.to_batches()):
        totals.ravel()[stripe * _CELLS_PER_STRIPE :][cells] = sums
    return totals


def _encode_stripes(totals: np.ndarray, first_stripe: int) -> pa.RecordBatch:
    filled = np.flatnonzero(totals)
    stripes, cells = np.divmod(filled, _CELLS_PER_STRIPE)
    starts, sizes = find_runs(stripes)
    return pa.record_batch(
        {
            "stripe": stripes[starts] + first_stripe,
            "cells": to_list_array(cells.astype(np.int16), sizes),
            "sums": to_list_array(totals[filled], sizes),
        }
    )


def _decode_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for stripe, cells, sums in zip(*batch.columns):
            yield stripe.as_py(), cells.values.to_numpy(), sums.values.to_numpy()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Tasks need many times a batch's size, so lower Spark's default unless the user chose one."""
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "4m"))

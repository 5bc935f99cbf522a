"""Tests for the helpers shared by the corpus operators."""

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from tillhouse.llm.frames import aggregate_array
from tillhouse.llm.suffix_arrays import suffix_arrays


def test_aggregate_array_sums_across_partitions_and_chunks(spark):
    def add_batch(totals, batch):
        np.add.at(totals.ravel(), batch["id"].to_numpy() * 7 % totals.size, 1)

    expected = np.bincount(np.arange(50_000) * 7 % 30_000).reshape(100, 300)
    assert (
        aggregate_array(spark.range(0, 50_000, 1, 5), add_batch, 100, 300) == expected
    ).all()
    assert not aggregate_array(spark.range(0), add_batch, 2).any()


def test_executor_code_runs_without_package_installed(tmp_path):
    script = """
import pickle, sys, numpy
sys.modules["tillhouse"] = None
sort = pickle.load(sys.stdin.buffer)
print(*sort(numpy.frombuffer(b"banana", "u1"), numpy.array([6])))
"""
    pickled_func = cloudpickle.dumps(suffix_arrays)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path
    )
    assert stdout.split() == b"5 3 1 0 4 2".split()

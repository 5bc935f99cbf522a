"""Tests that scratch storage is released as soon as it is no longer needed."""

from tillhouse.scratch import Relay, pin, temporary_pins
from tillhouse.sources import files


def test_only_temporary_checkpoints_are_removed(spark):
    before_df = pin(spark.range(1))
    with temporary_pins(spark):
        temp_df = pin(before_df.union(before_df))
        result_df = Relay().pin(temp_df)
    after_df = pin(result_df)
    files_exist = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, temp_df, result_df, after_df)
    ]
    assert files_exist == [True, False, True, True]

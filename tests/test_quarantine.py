"""Test that the quarantine contains exactly the rows rejected during cleaning."""

from tests.comparing import assert_rows_equal
from tillhouse.plans import staging
from tillhouse.quality.quarantine import read_quarantine, rejected_rows_quarantine
from tillhouse.sources.raw import read_table
from tillhouse.sources.schemas import PRIMARY_KEYS, REQUIRED_IDS


def test_valid_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, odd, tiny, tmp_path
):
    rejected_rows_quarantine(spark, tiny, str(tmp_path))
    rejected_rows_quarantine(spark, odd, str(tmp_path))
    for table in REQUIRED_IDS:
        raw_df = read_table(spark, odd, table)
        valid_df = (
            staging.deduplicate_table(raw_df, table)
            if table in PRIMARY_KEYS
            else staging.drop_missing_ids(raw_df, table)
        )
        if table == "raw_customers":
            valid_df = staging.deduplicate_by_person(valid_df)
        quarantined_df = read_quarantine(
            spark, str(tmp_path / "quarantine"), table
        ).drop("reason")
        assert_rows_equal(valid_df.unionByName(quarantined_df), raw_df.collect())

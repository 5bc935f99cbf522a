"""Tests for suggested corrections, using synthetic IDs and addresses with deliberate typos."""

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.quality.corrections import address_corrections, entered_id_corrections


def test_state_correction_requires_majority_agreement(spark, tmp_path):
    observations = [
        (1, "AA"),
        (1, " aa"),
        (1, "AA"),
        (1, "BB"),
        (1, None),
        (2, "AA"),
        (2, "BB"),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        raw_geolocation=[
            (zip_prefix, None, None, None, state) for zip_prefix, state in observations
        ],
        raw_customers=[("right", None, 1, None, "aa "), ("wrong", None, 1, None, "BB")],
        raw_sellers=[
            ("missing", 1),
            ("disputed", 2, None, "CC"),
            ("unmapped", 3, None, "CC"),
        ],
    )
    expected = [
        ("customer", "wrong", 1, "BB", "AA", 0.75),
        ("seller", "missing", 1, None, "AA", 0.75),
    ]
    assert_rows_equal(address_corrections(spark, data_dir), expected)


def test_id_correction_requires_unambiguous_match(spark, tmp_path):
    entered_ids = ["ab1", " AB1\xa0", "cd2 ", "ef3", "", None]
    data_dir = made_up.write_tables(
        tmp_path,
        raw_sellers=[("ab1",), ("ab1",), ("cd2",), ("CD2",), (" ",), (None,)],
        submissions=[
            {"submission_id": n, "seller_id": seller_id}
            for n, seller_id in enumerate(entered_ids)
        ],
    )
    assert_rows_equal(
        entered_id_corrections(spark, data_dir),
        [(1, "seller_id", entered_ids[1], "ab1")],
    )

from datetime import datetime
from functools import partial

import pytest
from rehome.functions import text, values
from tests.support import create_df


def apply_column_function(spark, data_type, column_fn, inputs):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn("value")).collect())


def test_map_flag_returns_yes_only_for_matching_value(spark):
    expected = {1: "yes", 0: "no", 2: "no", None: "no"}
    assert (
        apply_column_function(
            spark, "int", lambda value: values.map_flag(value, 1, "yes", "no"), expected
        )
        == expected
    )


def test_epoch_to_datetime_returns_null_when_out_of_range(spark):
    expected = {
        0: datetime(1970, 1, 1),
        values.LAST_SECOND: datetime(9999, 12, 31, 23, 59, 59),
        values.LAST_SECOND + 1: None,
        values.FIRST_SECOND - 1: None,
        2**63 - 1: None,
    }
    assert (
        apply_column_function(spark, "bigint", values.epoch_to_datetime, expected)
        == expected
    )


def test_epoch_to_datetime_handles_daylight_saving_time(spark):
    expected = {
        1_478_410_200: datetime(2016, 11, 6, 1, 30),
        1_478_413_800: datetime(2016, 11, 6, 1, 30),
        values.LAST_SECOND + 1: datetime(9999, 12, 31, 19),
        values.FIRST_SECOND: None,
    }
    assert (
        apply_column_function(
            spark,
            "bigint",
            partial(values.epoch_to_datetime, zone="America/New_York"),
            expected,
        )
        == expected
    )

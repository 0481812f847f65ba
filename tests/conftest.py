import pytest

from rehome.operators import skew
from rehome.runtime import build_session
from rehome.sources import site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Results must not depend on the session time zone, so the tests run in an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Force the code paths for large, skewed tables: any repeated key can be hot, and broadcasts are disabled."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(site, "SMALL_TABLE_BYTES", 0)
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

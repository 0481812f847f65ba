import inspect
import re

import pytest

from rehome import MigrationConfig
from rehome.cli import main
from rehome.jobs import JOBS
from tests.sites import THREE_NODE_SITE
from tests.support import assert_rows_equal, write_site


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    for job in JOBS:
        main(["describe", job])
        listed_params = re.findall(
            r"^  (\w+)",
            capsys.readouterr().out.partition("Parameters:")[2],
            re.MULTILINE,
        )
        assert ["spark", *listed_params] == list(
            inspect.signature(JOBS[job]).parameters
        )


def test_run_with_config_target_and_output(spark, tmp_path):
    source = write_site(tmp_path / "source", THREE_NODE_SITE)
    config_path = tmp_path / "settings.json"
    config_path.write_text(
        '{"post_types": {"page": "page"}, "class_standings": {"1": "Pupil"}}'
    )
    path_args = [
        "--target",
        str(tmp_path / "target"),
        "--output",
        str(tmp_path / "output"),
    ]
    main(["run", "migrate_posts", source, "--config", str(config_path), *path_args])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "output")).select("id", "post_type"),
        [(3, "page")],
    )
    assert (tmp_path / "target" / "wp_posts").is_dir()


def test_run_with_parameter_prints_rows(spark, tmp_path, capsys):
    main(
        [
            "run",
            "short_named_terms",
            write_site(tmp_path, THREE_NODE_SITE),
            "--set",
            "name_bytes=7",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Unused" in stdout and "Law" not in stdout


def test_rejects_unsupported_job_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["run", "profile_sources", "somewhere", "--target", "elsewhere"])
    assert "target" in capsys.readouterr().err


@pytest.mark.parametrize(
    "settings",
    [{"time_zone": "Nowhere/Else"}, {"post_types": {}}, {"degrees": ["A", "a "]}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises((ValueError, KeyError)):
        MigrationConfig(**settings)

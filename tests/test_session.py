"""Tests for Spark session configuration and concurrent actions."""

import pytest

from feedsync.session import build_session, run_concurrently
from tests.compare import override_settings


def test_explicit_config_takes_precedence_over_defaults(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    assert spark.conf.get(key) == "64"
    with override_settings(spark, {key: "7"}):
        assert build_session().conf.get(key) == "7"


def test_run_concurrently_completes_other_actions_when_one_fails(spark, tmp_path):
    def fail():
        raise OSError("no space left")

    with pytest.raises(OSError, match="no space left"):
        run_concurrently(
            fail, lambda: spark.range(3).write.parquet(str(tmp_path / "rows"))
        )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3

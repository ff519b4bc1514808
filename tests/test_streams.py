import datetime as dt

import pytest

from conftest import sf_dir
from tenderlake.schemas import SILVER_COLUMNS
from tenderlake.session import new_run_folder
from tenderlake.streaming import jobs

T = dt.datetime(2026, 10, 17, 5, 0, 0, tzinfo=dt.timezone.utc)
NO_TIME = [c for c in SILVER_COLUMNS if c != "data_coleta"]


def test_failed_gold_write_is_dead_lettered(spark):
    d = sf_dir("odd")

    def failing_refresh(*args, **kwargs):
        raise RuntimeError("sink unavailable (simulated for the test)")

    root = new_run_folder(spark, "dlq-test")
    with pytest.raises(Exception):
        jobs.run_both_streams(spark, d, root, T, refresh=failing_refresh)
    dead = jobs.read_silver_dead_letters(spark, root)
    assert dead.count() > 0
    assert dead.select("reason").distinct().collect()[0]["reason"] == "gold_write_failed"

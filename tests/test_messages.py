import datetime as dt
import json
import math

import pandas as pd

from conftest import sf_dir
from tenderlake.plans import raw_reports


def _is_obj(text):
    try:
        return isinstance(json.loads(text), dict)
    except (ValueError, TypeError):
        return False


def test_collected_at_is_one_time_per_batch(spark):
    df = raw_reports.collected_at(spark, sf_dir("odd"))
    assert df.select("data_coleta").distinct().count() == 1

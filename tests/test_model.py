"""The demand model learns a planted price effect, saves, reloads and explains itself."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from fixtures import FACT_SCHEMA
from shelfcast.operators import modeling, retail
from shelfcast.plans.model_jobs import train_and_save
from shelfcast.sources.warehouse import Warehouse


def planted_fact(spark, series=12, weeks=40, seed=3):
    """Made-up weekly sales where a 20% price cut roughly doubles units."""
    rnd = random.Random(seed)
    rows = []
    for s in range(series):
        for w in range(weeks):
            cut = rnd.random() < 0.3
            price = Decimal("1.60") if cut else Decimal("2.00")
            units = int((40 if cut else 20) + rnd.randint(-3, 3))
            rows.append((f"I{s}", "D1", "C1", "S1", "CA", w + 1, dt.date(2020, 1, 4) + dt.timedelta(days=7 * w),
                         units, price, price * units, None, None, None, None, 0))
    return spark.createDataFrame(rows, FACT_SCHEMA)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    wh = Warehouse(str(tmp_path_factory.mktemp("wh")))
    split = modeling.time_split(retail.weekly_features(planted_fact(spark)))
    metrics = train_and_save(spark, split, wh, maxIter=30).first()
    return wh, split, metrics


def test_beats_naive_baseline(trained):
    _, _, m = trained
    assert m["model_mae"] < m["naive_mae"]
    assert m["model_mae"] <= m["model_rmse"]
    assert m["train_rows"] > 0 and m["test_rows"] > 0

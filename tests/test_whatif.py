"""Price what-ifs and forecasts with a fixed linear scorer in place of the trained model."""

from __future__ import annotations

import json
import math
from decimal import Decimal

from fixtures import two_item_fact
from shelfcast import schemas
from shelfcast.operators import retail

D = Decimal


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, item_id string, store_id string, new_price decimal(18,4)")


REQUESTS = [
    (1, "A", "S1", D("1.87")),
    (2, "A", "S1", D("2.00")),
    (3, "A", "S1", D("2.53")),
    (4, "A", "S1", D("2.54")),
    (5, "B", "S1", D("1.00")),
    (6, "A", "S1", None),
    (7, "A", "S1", D("2.00")),
]

EXPECTED = {
    # request: status, warning, scenario units, delta units, scenario revenue, delta revenue
    1: ("ok", True, 67.6, 11.6, 126.412, 3.212),
    2: ("ok", False, 60, 4, 120, -3.2),
    3: ("ok", True, 49.4, -6.6, 124.982, 1.782),
    4: ("out_of_band", None, None, None, None, None),
    5: ("not_found", None, None, None, None, None),
    6: ("invalid_request", None, None, None, None, None),
    7: ("ok", False, 60, 4, 120, -3.2),
}


def test_feature_matrix_brute_force(spark):
    from shelfcast.operators import modeling

    split = modeling.time_split(retail.weekly_features(two_item_fact(spark)))
    matrix = {r["wm_yr_wk"]: r for r in modeling.demand_feature_matrix(split).collect()}
    for r in split.collect():
        want = [0.0 if r[c] is None else float(r[c]) for c in schemas.DEMAND_FEATURES]
        got = matrix[r["wm_yr_wk"]]
        assert got["features"] == want
        assert got["label"] == float(r["units_sold"]) and got["split"] == r["split"]

"""Laws of the order history: it replays the store."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tabprep.plans import orders
from tabprep.sources.layouts import state_at, version_history

VALUES = orders.ITEM_COLUMNS[2:]


def test_history_holds_every_state_of_the_store(spark, data_dir):
    rows = orders.deliveries(spark, data_dir)
    history = orders.order_version_history(spark, data_dir).cache()
    items = lambda df: sorted(map(tuple, df.select(*orders.ITEM_COLUMNS).collect()), key=repr)
    assert items(history.where("valid_to is null")) == items(orders.order_store_load(spark, data_dir))
    times = rows.selectExpr("explode(percentile_approx(loaded_at, array(0.0, 0.3, 0.9)))").collect()
    for (time,) in times:
        assert items(state_at(history, time)) == items(orders.store_state(rows.where(rows.loaded_at <= time)))


@pytest.mark.parametrize("seed", range(3))
def test_versions_match_plain_python_in_any_order(spark, seed):
    rng = random.Random(seed)
    day = datetime(2024, 1, 1)
    rows = []
    for load in range(400):  # Most deliveries are of one customer, and many of one order.
        customer, order = ("C1", f"O{rng.randrange(3)}") if rng.random() < 0.8 else (f"c{rng.randrange(5)}", "O1")
        rows.append((load, customer, order, rng.choice([None, day.date()]), rng.choice([None, Decimal("1.00"), Decimal("2.00")]),
                     rng.choice(["A", "a"]), rng.choice([None, 1]), day + timedelta(hours=rng.randrange(60))))
    expected, by_key = set(), {}
    for load, customer, order, *values, at in rows:
        by_key.setdefault((customer, order), {}).setdefault(at, []).append((load, tuple(values)))
    for key, found in by_key.items():
        versions = []
        for at in sorted(found):
            values = max(found[at], key=lambda x: x[0])[1]
            if not versions or versions[-1][0] != values:
                versions.append((values, at))
        ends = [at for _, at in versions[1:]] + [None]
        expected |= {(*key, n, *values, at, end) for n, ((values, at), end) in enumerate(zip(versions, ends), 1)}
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "load_id long, customer_id string, order_id string, order_date date, "
                                        "total_amount decimal(12,2), product_category string, quantity int, loaded_at timestamp")
    got = version_history(frame.repartition(5), orders.KEYS, orders.ORDER, VALUES)
    assert {tuple(r) for r in got.collect()} == expected

"""Subscriptions that arrive before their client or fund, over several deliveries."""

from __future__ import annotations

from datetime import datetime, timedelta

from fundlens.schema import TABLES
from fundlens.streaming import subscriptions

START = datetime(2024, 1, 1)
IDS = {"client_fund_subscriptions": "subscription_id", "client_accounts": "client_id", "funds": "fund_id"}


def deliver(spark, root: str, name: str, rows: list[tuple]) -> None:
    """One file with made-up rows of (id, day of arrival, further columns)."""
    full = []
    for key, day, *parents in rows:
        row = dict.fromkeys(TABLES[name].column_names) | dict(zip(("client_id", "fund_id"), parents, strict=False))
        row |= {IDS[name]: key, subscriptions.ARRIVALS[name]: START + timedelta(days=day)}
        full.append(tuple(row[c] for c in TABLES[name].column_names))
    spark.createDataFrame(full, TABLES[name].schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")


def states(df) -> dict:
    rows = df.collect()
    assert len({r["subscription_id"] for r in rows}) == len(rows)
    return {r["subscription_id"]: r["missing"] or (r["accepted_at"] - START).days for r in rows}


def test_subscriptions_wait_for_their_parents(spark, scratch):
    root, store = f"{scratch}/in", f"{scratch}/store"
    sources = {name: f"{root}/{name}" for name in IDS}
    deliver(spark, root, "funds", [(1, 0)])
    deliver(spark, root, "client_accounts", [(1, 0)])
    deliver(spark, root, "client_fund_subscriptions", [(1, 5, 1, 1), (2, 5, 2, 1), (3, 5, 3, 9), (4, 6, 4, 1)])
    first = subscriptions.subscription_intake(spark, sources, store)
    assert states(first) == {1: 5, 2: "client", 3: "client,fund", 4: "client"}
    assert spark.read.parquet(f"{store}/accepted").count() == 1 and spark.read.parquet(f"{store}/set_aside").count() == 0

    deliver(spark, root, "client_accounts", [(2, 35), (4, 37)])
    deliver(spark, root, "client_accounts", [(3, 20)])
    expected = {1: 5, 2: 35, 3: "fund", 4: "client"}
    assert states(subscriptions.subscription_intake(spark, sources, store, max_files=1)) == expected
    assert states(subscriptions.subscription_intake(spark, sources, store)) == expected
    assert states(subscriptions.subscription_intake(spark, sources, f"{scratch}/once")) == expected
    assert spark.read.parquet(f"{store}/set_aside").count() == 2

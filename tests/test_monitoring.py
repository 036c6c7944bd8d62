"""Volume anomalies and forecasts against hand-checked and brute-force results."""

import datetime as dt
import decimal

import pandas as pd

from tidemill.operators.monitoring import daily_store_amounts, volume_anomalies, weekday_profile_forecast

ROLL = "cdate date, store_id bigint, item_id bigint, amount decimal(18,2)"
START = dt.date(2024, 1, 1)  # a Monday


def day_rows(day, store, n, amount="10.00"):
    return [(day, store, i, decimal.Decimal(amount)) for i in range(n)]


def test_volume_anomalies(spark):
    history = []
    for w in range(6):
        history += day_rows(START + dt.timedelta(weeks=w), 1, 3 + (w % 2))
    history += day_rows(START + dt.timedelta(days=1), 2, 3)  # store 2 has one Tuesday only
    candidate = (
        day_rows(START + dt.timedelta(weeks=6), 1, 40)  # Monday with ten times the items
        + day_rows(START + dt.timedelta(weeks=7), 1, 4)  # an ordinary Monday
        + day_rows(START + dt.timedelta(days=8), 2, 50)
    )
    got = {
        (r.cdate, r.store_id): (r.is_anomaly, r.reason)
        for r in volume_anomalies(spark.createDataFrame(candidate, ROLL), spark.createDataFrame(history, ROLL)).collect()
    }
    assert got[(START + dt.timedelta(weeks=6), 1)] == (True, "rows_and_amount")
    assert got[(START + dt.timedelta(weeks=7), 1)] == (False, None)
    assert got[(START + dt.timedelta(days=8), 2)] == (False, "too_little_history")


def test_store_days_without_rows(spark):
    days = [START + dt.timedelta(weeks=w) for w in range(8)]
    history = [row for day in days[:6] for row in day_rows(day, 1, 3) + day_rows(day, 2, 3)]
    history += [row for day in days[:4] for row in day_rows(day, 3, 3)]  # store 3 sells on some Mondays only
    candidate = day_rows(days[6], 1, 3) + day_rows(days[7], 1, 3) + day_rows(days[7], 2, 3)
    found = volume_anomalies(spark.createDataFrame(candidate, ROLL), spark.createDataFrame(history, ROLL)).where("is_anomaly").collect()
    assert [(r.cdate, r.store_id, r.n_rows, r.amount, r.reason) for r in found] == [(days[6], 2, 0, 0, "missing")]


def test_forecast_matches_pandas(spark):
    rows = []
    for d in range(60):
        day = START + dt.timedelta(days=d)
        for store in (1, 2):
            amt = decimal.Decimal(100 + 10 * day.weekday() + store + (d % 3))
            rows.append((day, store, 1, amt))
    rows.append((None, 1, 1, decimal.Decimal("999")))  # undated, ignored
    lines = spark.createDataFrame(rows, ROLL)
    got = {(r.store_id, r.forecast_date): float(r.forecast_amount) for r in weekday_profile_forecast(daily_store_amounts(lines)).collect()}

    pdf = pd.DataFrame([r for r in rows if r[0] is not None], columns=["cdate", "store_id", "item_id", "amount"])
    pdf["amount"] = pdf["amount"].astype(float)
    daily = pdf.groupby(["store_id", "cdate"], as_index=False)["amount"].sum()
    last = daily["cdate"].max()
    want = {}
    for store, g in daily.groupby("store_id"):
        level = g.sort_values("cdate").tail(28)["amount"].mean()
        overall = g["amount"].mean()
        wd = g.assign(w=[c.isoweekday() % 7 for c in g["cdate"]]).groupby("w")["amount"].mean()
        for h in range(1, 8):
            day = last + dt.timedelta(days=h)
            want[(store, day)] = round(level * wd[day.isoweekday() % 7] / overall, 2)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 0.011, (k, got[k], want[k])

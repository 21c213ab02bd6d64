"""Approximate and model-based queries, checked against exact pandas versions
and their stated error bounds or laws."""

import math

import numpy as np
import pandas as pd
import pytest

from audience_pulse.operators import analytics as A
from audience_pulse.plans.reports import COMPARED_NAMES
from audience_pulse.sources.tables import Tables


@pytest.fixture(scope="module")
def frames(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    samples = t.samples.toPandas()
    entities = t.entities.toPandas()
    joined = samples.merge(entities, on="entity_id")
    v = 100.0 * joined["accounts_active"].astype("float") / joined["subscribers"].astype("float").replace(0, np.nan)
    joined["v"] = v
    return t, samples, entities, joined


def test_percentiles_within_rank_error(frames):
    t, _, _, joined = frames
    got = A.activity_percentiles_approx(t.entities, t.samples).toPandas().set_index("name")
    vals = joined.dropna(subset=["v"]).groupby("name")["v"]
    assert set(got.index) == set(vals.groups)
    for name, series in vals:
        xs = np.sort(series.to_numpy())
        n = len(xs)
        assert got.loc[name, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got.loc[name, col]
            assert np.isclose(xs, x).any()
            assert (xs < x).sum() <= (q + 0.01) * n
            assert (xs <= x).sum() >= (q - 0.01) * n
        assert got.loc[name, "p50"] <= got.loc[name, "p90"] <= got.loc[name, "p99"]


def test_distinct_entities_within_error(frames):
    t, samples, _, _ = frames
    got = A.distinct_entities_daily_approx(t.samples).toPandas()
    day = pd.to_datetime(samples["ts_ms"] // 1000, unit="s").dt.date
    exact = samples.assign(day=day).groupby("day").agg(samples=("sample_id", "size"), entities=("entity_id", "nunique"))
    got = got.set_index("day")
    assert set(got.index) == set(exact.index)
    for d, row in exact.iterrows():
        assert got.loc[d, "samples"] == row["samples"]
        assert abs(got.loc[d, "entities"] - row["entities"]) <= 0.05 * row["entities"]


def test_anomalies_match_pandas(frames):
    t, _, _, joined = frames
    j = joined.dropna(subset=["v"]).copy()
    j["hod"] = (j["ts_ms"] // 3600000) % 24
    g = j.groupby(["entity_id", "hod"])["v"]
    j["m"] = g.transform("mean")
    j["s"] = g.transform(lambda x: x.std(ddof=0))
    j["n"] = g.transform("size")
    for z in (4.0, 2.0):
        want = j[(j["n"] >= 10) & (j["s"] > 0) & ((j["v"] - j["m"]).abs() > z * j["s"])]
        got = A.activity_anomalies(t.entities, t.samples, z_limit=z).toPandas()
        assert set(got["sample_id"]) == set(want["sample_id"])
        if len(got):
            merged = got.merge(want, on="sample_id")
            assert np.allclose(merged["z"], (merged["v"] - merged["m"]) / merged["s"])


def test_similarity_matches_pandas(frames):
    t, _, _, joined = frames
    j = joined[joined["name"].isin(COMPARED_NAMES)].copy()
    j["dt_hour"] = (j["ts_ms"] // 3600000) * 3600
    h = j.groupby(["name", "dt_hour"]).agg(a=("accounts_active", "mean"), s=("subscribers", "mean"))
    h["active"] = 100.0 * h["a"] / h["s"].replace(0, np.nan)
    wide = h["active"].unstack("name")
    got = A.activity_similarity(t.entities, t.samples, COMPARED_NAMES).toPandas()
    registered = sorted(set(t.entities.toPandas()["name"]) & set(COMPARED_NAMES))
    assert len(got) == len(registered) * (len(registered) - 1) // 2
    for r in got.itertuples():
        assert r.name_a < r.name_b
        if r.name_a in wide and r.name_b in wide:
            both = wide[[r.name_a, r.name_b]].dropna()
        else:
            both = pd.DataFrame(columns=[r.name_a, r.name_b])
        assert r.hours == len(both)
        if len(both) < 3 or both[r.name_a].std() == 0 or both[r.name_b].std() == 0:
            assert r.corr is None or math.isnan(r.corr)
        else:
            assert -1 <= r.corr <= 1
            assert math.isclose(r.corr, both[r.name_a].corr(both[r.name_b]), abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_clusters_are_a_fixed_point(spark, data_root, scale):
    t = Tables(spark, f"{data_root}/{scale}")
    profiles = A.activity_profiles(t.entities, t.samples).toPandas().set_index("name")
    got = A.activity_profile_clusters(t.entities, t.samples, 6).toPandas().set_index("name")
    assert set(got.index) == set(profiles.index)
    dims = [f"p{h}" for h in range(24)]
    X = profiles.loc[got.index, dims].to_numpy()
    labels = got["cluster"].to_numpy()
    k = 6 if len(got) >= 6 else len(got)
    assert set(labels) == set(range(k))
    cents = np.stack([X[labels == c].mean(axis=0) for c in range(k)])
    dist = np.sqrt(((X[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    assert (dist.argmin(axis=1) == labels).all()
    assert np.allclose(dist[np.arange(len(labels)), labels], got["distance"].to_numpy())


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_forecast_beats_last_value(spark, data_root, scale):
    t = Tables(spark, f"{data_root}/{scale}")
    got = A.subscriber_forecast(t.entities, t.samples).toPandas()
    assert len(got) > 0
    samples = t.samples.toPandas().merge(t.entities.toPandas(), on="entity_id")
    samples = samples.dropna(subset=["subscribers"])
    samples["day"] = pd.to_datetime(samples["ts_ms"] // 1000, unit="s").dt.date
    daily = samples.groupby(["name", "day"])["subscribers"].mean()
    days = sorted(pd.to_datetime(t.samples.toPandas()["ts_ms"] // 1000, unit="s").dt.date.unique())
    holdout = set(days[-7:])
    ours, naive = [], []
    for name, g in got.groupby("name"):
        series = daily.loc[name]
        train = series[[d not in holdout for d in series.index]]
        assert len(train) >= 14
        last = train.iloc[-1]
        g = g[g["actual"] != 0]
        if len(g):
            ours.append((abs(g["predicted"] - g["actual"]) / g["actual"].abs()).mean())
            naive.append((abs(last - g["actual"]) / g["actual"].abs()).mean())
    assert np.median(ours) <= np.median(naive)


def test_similarity_of_names_that_differ_by_case(spark):
    entities = spark.createDataFrame([(1, "news", True), (2, "News", True), (3, "a`b", True)], "entity_id long, name string, is_active boolean")
    rows = [(e * 10 + h, e, h * 3600000, 100, 10 + h * (1 if e < 3 else -1)) for e in (1, 2, 3) for h in range(4)]
    samples = spark.createDataFrame(rows, "sample_id long, entity_id long, ts_ms long, subscribers long, accounts_active long")
    got = {(r.name_a, r.name_b): round(r["corr"], 6) for r in A.activity_similarity(entities, samples, ["news", "News", "a`b"]).collect()}
    assert got == {("News", "a`b"): -1.0, ("News", "news"): 1.0, ("a`b", "news"): -1.0}

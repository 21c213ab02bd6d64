"""Approximate summaries and analytical models over the sample store.

Sketch aggregates (quantiles, distinct counts) combine map-side, so a hot
entity or day never gathers its raw rows in one task.  The models iterate on
the driver over small per-entity tables (one row per entity), with each step a
distributed aggregate; the driver only ever holds k centroids or a few scalars.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_pulse.functions import mean, percent, utc_day, utc_hour_of_day
from audience_pulse.operators.activity import activity_aggregates, hourly_activity_by_id
from audience_pulse.session import checkpoint_dir, written


def _names(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id", "name")


def _sample_values(samples: DataFrame) -> DataFrame:
    """Samples with v = their own active percentage, where defined."""
    v = percent("accounts_active", "subscribers")
    return samples.select("sample_id", "entity_id", "ts_ms", v.alias("v")).where(F.col("v").isNotNull())


def activity_percentiles_approx(entities: DataFrame, samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-sample activity per entity.

    The quantile sketch has rank error about 1/accuracy and returns values
    that occur in the data.
    """
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    agg = _sample_values(samples).groupBy("entity_id").agg(F.count("v").alias("n"), q.alias("q"))
    return agg.join(_names(entities), "entity_id").select("name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def distinct_entities_daily_approx(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact samples and approximate distinct entities (HyperLogLog++) per UTC day."""
    return samples.groupBy(utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.approx_count_distinct("entity_id", rsd).alias("entities"))


def activity_anomalies(entities: DataFrame, samples: DataFrame, min_group: int = 10,
                       z_limit: float = 4.0) -> DataFrame:
    """Samples whose activity is more than ``z_limit`` population standard
    deviations from the entity's mean for that UTC hour of day.

    The baselines are a grouped aggregate (one row per entity and hour of day)
    written first and joined back to the samples.  Their size is then known, so a hot
    entity's rows stay where they are or are split, and are never gathered.
    """
    vals = _sample_values(samples).withColumn("hod", utc_hour_of_day("ts_ms"))
    base = vals.groupBy("entity_id", "hod").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("baseline_mean"),
        F.stddev_pop("v").alias("baseline_std"))
    base = base.where((F.col("n") >= F.lit(min_group)) & (F.col("baseline_std") > F.lit(0.0)))
    joined = vals.join(written(base.join(_names(entities), "entity_id"), "baselines"), ["entity_id", "hod"])
    z = (F.col("v") - F.col("baseline_mean")) / F.col("baseline_std")
    return joined.where(F.abs(F.col("v") - F.col("baseline_mean")) > F.lit(z_limit) * F.col("baseline_std")).select(
        "sample_id", "name", "ts_ms", F.col("v").alias("active"), "baseline_mean", "baseline_std", z.alias("z"))


def activity_similarity(entities: DataFrame, samples: DataFrame, names: list) -> DataFrame:
    """Pearson correlation of hourly activity for every pair of the chosen
    registered names, over the hours where both have a value.

    The hourly series are pivoted into one column per entity id, so each pair is
    one ``corr`` aggregate over hours; no pairs of rows are formed.
    """
    chosen = entities.where(F.col("name").isin(*names)).select("entity_id", "name")
    registered = {r["name"]: r["entity_id"] for r in chosen.orderBy("name").collect()}
    ids = F.broadcast(chosen.select("entity_id"))
    hourly = hourly_activity_by_id(samples.join(ids, "entity_id", "left_semi"))
    wide = hourly.groupBy("dt_hour").pivot("entity_id", list(registered.values())).agg(F.first("active"))
    pairs = list(itertools.combinations(sorted(registered), 2))
    if not pairs:
        return entities.sparkSession.createDataFrame([], "name_a string, name_b string, hours bigint, corr double")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(str(registered[a])), F.col(str(registered[b]))
        aggs.append(F.count(F.when(ca.isNotNull() & cb.isNotNull(), F.lit(1))).alias(f"h{i}"))
        aggs.append(F.corr(ca, cb).alias(f"c{i}"))
    row = wide.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        c = F.col(f"c{i}")
        ok = (F.col(f"h{i}") >= F.lit(3)) & c.isNotNull() & ~F.isnan(c)
        clamped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c))
        structs.append(F.struct(F.lit(a).alias("name_a"), F.lit(b).alias("name_b"),
                                F.col(f"h{i}").alias("hours"), F.when(ok, clamped).alias("corr")))
    return row.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


# ---------------------------------------------------------------- clustering

def activity_profiles(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """(entity_id, name, p0..p23): hourly relative activity divided by overall
    relative activity, for entities with all 24 hours and overall activity > 0."""
    keyed = samples.withColumn("h", utc_hour_of_day("ts_ms"))
    hourly = activity_aggregates(keyed, ["entity_id", "h"]).select(
        "entity_id", "h", percent("active_mean", "subscribers_mean").alias("a"))
    wide = hourly.groupBy("entity_id").pivot("h", list(range(24))).agg(F.first("a"))
    overall = activity_aggregates(samples, ["entity_id"]).select(
        "entity_id", percent("active_mean", "subscribers_mean").alias("A"))
    joined = wide.join(overall, "entity_id").join(_names(entities), "entity_id")
    complete = F.lit(True)
    for h in range(24):
        complete = complete & F.col(str(h)).isNotNull()
    kept = joined.where(complete & F.col("A").isNotNull() & (F.col("A") > F.lit(0.0)))
    return kept.select("entity_id", "name", *[(F.col(str(h)) / F.col("A")).alias(f"p{h}") for h in range(24)])


def _dist2(dims: list, centroid: list) -> Column:
    """Squared distance to a centroid.  The centroid is one array value, so that
    each pass runs the same compiled code."""
    squares = F.zip_with(F.array(*dims), F.lit([float(c) for c in centroid]), lambda x, c: (x - c) * (x - c))
    return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)


def _nearest(dims: list, centroids: list) -> Column:
    """Index of the nearest centroid, ties to the lower index."""
    return F.array_min(F.array(*[F.struct(_dist2(dims, c).alias("d"), F.lit(j).alias("j"))
                                 for j, c in enumerate(centroids)]))["j"]


def kmeans_fixed_point(points: DataFrame, key: str, dims: list, k: int):
    """Lloyd iterations until no point changes cluster.

    Returns (assigned points, centroids).  Seeds are chosen by farthest-point
    order starting from the smallest key, so runs are repeatable.  With fewer
    distinct points than ``k``, each gets a cluster of its own.  An empty
    cluster is re-seeded with the point farthest from its centroid.
    """
    checkpoint_dir(points.sparkSession)
    pts = points.select(key, *dims).checkpoint(eager=True)
    k = min(k, pts.select(*dims).distinct().count())
    if k == 0:
        return pts.withColumn("cluster", F.lit(None).cast("int")), []
    first = pts.orderBy(key).limit(1).collect()[0]
    centroids = [[first[d] for d in dims]]
    while len(centroids) < k:
        near = F.least(*[F.sqrt(_dist2(dims, c)) for c in centroids]) if len(centroids) > 1 else F.sqrt(
            _dist2(dims, centroids[0]))
        far = pts.orderBy(near.desc(), F.col(key)).limit(1).collect()[0]
        centroids.append([far[d] for d in dims])
    assign_prev = _nearest(dims, centroids)
    while True:
        cur = pts.withColumn("_prev", assign_prev)
        means = cur.groupBy("_prev").agg(*[F.avg(d).alias(d) for d in dims]).collect()
        new_centroids = [c[:] for c in centroids]
        found = set()
        for r in means:
            new_centroids[r["_prev"]] = [r[d] for d in dims]
            found.add(r["_prev"])
        missing = [j for j in range(k) if j not in found]
        if missing:
            dist_own = F.sqrt(F.element_at(F.array(*[_dist2(dims, c) for c in new_centroids]),
                                           F.col("_prev") + F.lit(1)))
            far = cur.orderBy(dist_own.desc(), F.col(key)).limit(len(missing)).collect()
            for j, r in zip(missing, far):
                new_centroids[j] = [r[d] for d in dims]
        assign_new = _nearest(dims, new_centroids)
        changed = pts.where(assign_new != assign_prev).limit(1).count()
        centroids = new_centroids
        assign_prev = assign_new
        if changed == 0 and not missing:
            break
    assigned = pts.withColumn("cluster", assign_prev.cast("int"))
    final = {r["cluster"]: [r[d] for d in dims]
             for r in assigned.groupBy("cluster").agg(*[F.avg(d).alias(d) for d in dims]).collect()}
    centroids = [final.get(j, centroids[j]) for j in range(k)]
    return assigned, centroids


def activity_profile_clusters(entities: DataFrame, samples: DataFrame, k: int = 6) -> DataFrame:
    """Cluster entities by the shape of their daily rhythm (k-means on the
    24-hour profile normalised by overall activity)."""
    profiles = activity_profiles(entities, samples)
    dims = [f"p{h}" for h in range(24)]
    assigned, centroids = kmeans_fixed_point(profiles, "name", dims, k)
    if not centroids:
        return assigned.select("name", "cluster", F.lit(None).cast("double").alias("distance"))
    own = F.element_at(F.array(*[_dist2(dims, c) for c in centroids]), F.col("cluster") + F.lit(1))
    return assigned.select("name", "cluster", F.sqrt(own).alias("distance"))


# ------------------------------------------------------------------ forecast

def _fit(daily: DataFrame, last_n: int) -> DataFrame:
    """Per entity, three candidate forecasts fitted on ``daily`` rows:
    last value, mean of the last 7 days, and a least-squares trend over the
    last ``last_n`` days."""
    w = Window.partitionBy("entity_id").orderBy(F.col("x").desc())
    recent = daily.withColumn("_r", F.row_number().over(w))
    return recent.groupBy("entity_id").agg(
        F.max_by("actual", "x").alias("last_value"),
        F.avg(F.when(F.col("_r") <= 7, F.col("actual"))).alias("recent_mean"),
        F.regr_slope(F.when(F.col("_r") <= last_n, F.col("actual")), F.col("x")).alias("slope"),
        F.regr_intercept(F.when(F.col("_r") <= last_n, F.col("actual")), F.col("x")).alias("intercept"))


def _predictions(fits: DataFrame, x: Column) -> dict:
    trend = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("last_value"))
    return {"naive": F.col("last_value"), "mean7": F.col("recent_mean"), "trend": trend}


def subscriber_forecast(entities: DataFrame, samples: DataFrame, holdout_days: int = 7,
                        min_training_days: int = 14, trend_days: int = 14) -> DataFrame:
    """Forecast each entity's daily mean audience over the last ``holdout_days``
    days that hold samples, from earlier days only.

    For each entity the model (last value, 7-day mean or linear trend) is the
    one with the lowest mean absolute percentage error on the last
    ``holdout_days`` training days when fitted on the days before them; the
    last value is kept unless another model is strictly better.
    """
    days = samples.select(utc_day("ts_ms").alias("day")).distinct()
    ranked = days.select("day", F.row_number().over(Window.orderBy(F.col("day").desc())).alias("day_rank"))
    daily = (samples.where(F.col("subscribers").isNotNull())
             .groupBy("entity_id", utc_day("ts_ms").alias("day"))
             .agg(mean("subscribers").alias("actual"))
             .join(F.broadcast(ranked), "day")
             .withColumn("x", F.unix_date("day").cast("double")))
    checkpoint_dir(samples.sparkSession)
    daily = daily.checkpoint(eager=True)
    train = daily.where(F.col("day_rank") > F.lit(holdout_days))
    hold = daily.where(F.col("day_rank") <= F.lit(holdout_days))
    enough = train.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= F.lit(min_training_days)).select("entity_id")
    fit_inner = train.where(F.col("day_rank") > F.lit(2 * holdout_days))
    valid = train.where(F.col("day_rank") <= F.lit(2 * holdout_days))
    inner = _fit(fit_inner, trend_days)
    v = valid.join(inner, "entity_id")
    preds = _predictions(inner, F.col("x"))
    ape = {m: F.when(F.col("actual") != 0, F.abs(p - F.col("actual")) / F.abs(F.col("actual")))
           for m, p in preds.items()}
    scores = v.groupBy("entity_id").agg(*[F.avg(e).alias(f"mape_{m}") for m, e in ape.items()])
    best = F.lit("naive")
    best_score = F.col("mape_naive")
    for m in ("mean7", "trend"):
        better = F.col(f"mape_{m}").isNotNull() & (best_score.isNull() | (F.col(f"mape_{m}") < best_score))
        best = F.when(better, F.lit(m)).otherwise(best)
        best_score = F.when(better, F.col(f"mape_{m}")).otherwise(best_score)
    choice = scores.select("entity_id", best.alias("model"))
    full = _fit(train.join(enough, "entity_id", "left_semi"), trend_days)
    out = hold.join(full, "entity_id").join(choice, "entity_id", "left")
    p = _predictions(full, F.col("x"))
    predicted = (F.when(F.col("model") == "trend", p["trend"])
                 .when(F.col("model") == "mean7", p["mean7"])
                 .otherwise(p["naive"]))
    return out.join(_names(entities), "entity_id").select(
        "name", "day", predicted.cast("double").alias("predicted"), F.col("actual").cast("double").alias("actual"))

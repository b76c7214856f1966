"""Incremental loads, graph scores, sketches, sampling and models checked by brute force."""

import datetime as dt
import hashlib
import math
import os
from decimal import Decimal

import numpy as np
from pyspark.sql.types import DoubleType

from strata.operators.graph import connected_components, pagerank
from strata.plans import  trip_reports
from strata.plans import trip_sql as sql


def java_double(x: float) -> str:
    """Text of a double as Java renders it: shortest digits, E-notation below 1e-3 or from 1e7."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        if "e" in s or "E" in s:
            s = format(Decimal(s), "f")
        return s if "." in s else s + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    d = "".join(map(str, digits)).rstrip("0") or "0"
    e = len(digits) + exp - 1
    mant = d[0] + "." + (d[1:] or "0")
    return ("-" if sign else "") + f"{mant}E{e}"


def render(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, dt.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    return str(v)


def brute_force_hashes(duck):
    rows = duck.execute("WITH " + sql.CONFORMED_TRIPS + " SELECT * FROM conformed").fetchall()
    out = {}
    for r in rows:
        key = hashlib.md5("|".join(render(v) for v in r[:19]).encode("utf-8")).hexdigest()
        out[key] = min(out.get(key, r[19]), r[19])
    return out, len(rows)


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (3, 3, 2.0), (1, 4, 1.0), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r.vertex: r.rank for r in pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = (1 - d) / n + d * flow + d * dangling / n
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_connected_components_label_with_smallest_member(spark):
    edges = spark.createDataFrame([("B", "C"), ("C", "D"), ("X", "Y"), ("A", "B"), ("Y", "Y")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X"}


def test_approximate_routes_within_five_percent(spark, duck, sf001):
    got = {r.month: r for r in trip_reports.approx_distinct_routes_monthly(spark, sf001).collect()}
    for month, trips, routes in duck.execute(sql.APPROX_ROUTES_EXACT_SQL).fetchall():
        assert got[month].trips == trips
        assert abs(got[month].routes - routes) <= 0.05 * routes


def test_fare_quantiles_rank_tolerance(spark, duck, sf001):
    got = {r.PULocationID: r for r in trip_reports.approx_fare_quantiles_by_zone(spark, sf001).collect()}
    rows = duck.execute("WITH " + sql.VALID_TRIPS + " SELECT PULocationID, list(fare_amount ORDER BY fare_amount) "
                        "FROM valid GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for zone, fares in rows:
        n = len(fares)
        assert got[zone].trips == n
        for q, val in ((0.5, got[zone].p50), (0.9, got[zone].p90), (0.99, got[zone].p99)):
            lo = sum(1 for f in fares if f < val)
            hi = sum(1 for f in fares if f <= val)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_stratified_sample_is_repeatable_and_sized(spark, sf001):
    a = trip_reports.stratified_trip_sample(spark, sf001, seed=5)
    b = trip_reports.stratified_trip_sample(spark, sf001, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    valid = trip_reports.valid_trip_rows(spark, sf001)
    n = valid.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert a.drop("Borough").exceptAll(valid).count() == 0


def test_connected_components_on_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1)] + [(1000 + i, 1000 + i + 1) for i in range(5)],
                                  "src int, dst int")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(n))
    assert all(got[1000 + i] == 1000 for i in range(6))

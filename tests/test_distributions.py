import math

import numpy as np
import pytest

from oracle import assert_same, duck_rows
from paylens.plans import distributions as dist


def _values(folder, below):
    _, rows = duck_rows(
        folder,
        "SELECT CASE WHEN dispute_status_for_publication = 'No' THEN 0 ELSE 1 END, trunc(total_amount_of_payment_usdollars)"
        f" FROM general_payments WHERE total_amount_of_payment_usdollars IS NOT NULL AND trunc(total_amount_of_payment_usdollars) < {below}",
    )
    return [(int(a), float(b)) for a, b in rows]


def test_histogram_matches_sql(spark, odd):
    assert_same(dist.amount_histogram(spark, odd), odd, dist.AMOUNT_HISTOGRAM_SQL)


def test_box_stats_match_sql(spark, odd):
    assert_same(dist.amount_box_stats(spark, odd), odd, dist.AMOUNT_BOX_STATS_SQL)


def test_auto_histogram_bins(spark, odd):
    xs = np.array([v for _, v in _values(odd, 50)])
    q1, q3 = np.quantile(xs, [0.25, 0.75])
    width = 2 * (q3 - q1) * len(xs) ** (-1 / 3)
    k = 1 if width == 0 or xs.max() == xs.min() else int(min(max(math.ceil((xs.max() - xs.min()) / width), 1), 50))
    rows = sorted(dist.amount_histogram_auto(spark, odd).collect(), key=lambda r: r["bin"])
    assert len(rows) == k
    assert sum(r["n"] for r in rows) == len(xs)
    w = (xs.max() - xs.min()) / k
    for r in rows:
        lo = xs.min() + (r["bin"] - 1) * w
        hi = xs.min() + r["bin"] * w
        expected = ((xs >= lo) & ((xs < hi) | ((r["bin"] == k) & (xs == xs.max())))).sum()
        assert r["n"] == expected


def test_approx_box_stats_within_rank_error(spark, odd):
    vals = _values(odd, 50)
    for r in dist.approx_box_stats(spark, odd).collect():
        xs = np.array(sorted(v for l, v in vals if l == r["strittig"]))
        n = len(xs)
        assert r["n"] == n
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = r[name]
            assert (xs < v).sum() <= q * n + 0.01 * n and (xs <= v).sum() >= q * n - 0.01 * n
        iqr = r["q3"] - r["q1"]
        lo, hi = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        inside = xs[(xs >= lo) & (xs <= hi)]
        assert (r["lower_whisker"], r["upper_whisker"]) == (inside.min(), inside.max())
        assert r["outliers"] == n - len(inside)


def test_approx_quantiles_within_rank_error(spark, odd):
    _, rows = duck_rows(odd, "SELECT total_amount_of_payment_usdollars FROM general_payments WHERE total_amount_of_payment_usdollars IS NOT NULL")
    xs = np.array(sorted(float(r[0]) for r in rows))
    n = len(xs)
    got = dist.approx_amount_quantiles(spark, odd).collect()
    assert [r["q"] for r in got] == dist.QUANTILES
    for r in got:
        v = float(r["value"])
        assert v in set(xs)
        assert (xs < v).sum() <= r["q"] * n + 0.001 * n and (xs <= v).sum() >= r["q"] * n - 0.001 * n


def _poly31(s):
    if s is None:
        return 0
    h = 0
    for b in s.encode():
        h = (h * 31 + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_density_matches_brute_force(spark, sf0001):
    _, rows = duck_rows(
        sf0001,
        "SELECT CASE WHEN dispute_status_for_publication = 'No' THEN 0 ELSE 1 END, recipient_state,"
        " trunc(total_amount_of_payment_usdollars) FROM general_payments"
        " WHERE total_amount_of_payment_usdollars IS NOT NULL AND trunc(total_amount_of_payment_usdollars) < 50",
    )
    got = {(r["strittig"], r["i"], r["j"]): r for r in dist.state_amount_density(spark, sf0001).collect()}
    for label in (0, 1):
        pts = np.array([(abs(float(_poly31(s))) / 1e19, float(y)) for l, s, y in rows if l == label])
        n = len(pts)
        if n < 2:
            continue
        hx = pts[:, 0].std(ddof=1) * n ** (-1 / 6)
        hy = pts[:, 1].std(ddof=1) * n ** (-1 / 6)
        gx = pts[:, 0].min() + np.arange(100) * (pts[:, 0].max() - pts[:, 0].min()) / 99
        gy = pts[:, 1].min() + np.arange(100) * (pts[:, 1].max() - pts[:, 1].min()) / 99
        phi = lambda z: np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        kx = phi((gx[:, None] - pts[None, :, 0]) / hx)
        ky = phi((gy[:, None] - pts[None, :, 1]) / hy)
        dens = kx @ ky.T / (n * hx * hy)
        for i, j in ((0, 0), (10, 40), (50, 50), (99, 99), (33, 7)):
            r = got[(label, i, j)]
            assert r["x"] == pytest.approx(gx[i]) and r["y"] == pytest.approx(gy[j])
            assert r["density"] == pytest.approx(dens[i, j], rel=1e-6, abs=1e-300)
    assert len(got) % 10000 == 0

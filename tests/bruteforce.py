"""A plain single-machine version of the learned scorecard, written the obvious way.

Pair counting for Gini, pandas ranks for Spearman, sorted lists for cuts, loops for
merging and cutoffs. Tests compare the distributed fit with it on small tables.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import numpy as np
import pandas as pd


def gini(values: pd.Series, bad: pd.Series) -> float | None:
    ok = values.notna()
    v, b = values[ok].astype(float).to_numpy(), bad[ok].to_numpy()
    bv, gv = v[b], v[~b]
    if len(bv) == 0 or len(gv) == 0:
        return None
    wins2 = sum(int((x > gv).sum()) * 2 + int((x == gv).sum()) for x in bv)
    return (wins2 - len(bv) * len(gv)) / (len(bv) * len(gv))


def spearman(a: pd.Series, b: pd.Series) -> float:
    ok = a.notna() & b.notna()
    if ok.sum() < 2:
        return 0.0
    ra, rb = a[ok].rank(method="average"), b[ok].rank(method="average")
    sa, sb = ra.std(ddof=0), rb.std(ddof=0)
    if sa == 0 or sb == 0:
        return 0.0
    return max(-1.0, min(1.0, float(((ra - ra.mean()) * (rb - rb.mean())).mean() / (sa * sb))))


def cuts(values: pd.Series) -> list[float]:
    v = sorted(values.dropna().astype(float))
    if not v:
        return []
    n = len(v)
    cand = {v[max(1, math.ceil(k * n / 4)) - 1] for k in (1, 2, 3)}
    return sorted(c for c in cand if c != v[-1])


def band_of(x, cs, null_band):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return null_band
    for i, c in enumerate(cs):
        if x <= c:
            return i
    return len(cs)


def merge(counts):
    """Of all ways to join neighbouring bands that leave the rates in order, the closest one.

    Closeness is the squared distance of joined rates from the bands' own, weighted by loans;
    among equals the one with most bands wins.
    """
    bands = [c for c in counts if c[1]]
    rate = lambda group: Fraction(sum(c[2] for c in group), sum(c[1] for c in group))
    ways = []
    for cut in itertools.product((False, True), repeat=max(0, len(bands) - 1)):
        ends = [0, *(i for i, split in enumerate(cut, 1) if split), len(bands)]
        groups = [bands[a:b] for a, b in zip(ends, ends[1:]) if b > a]
        rates = [rate(g) for g in groups]
        if not bands or rates == sorted(rates, reverse=rate(bands[:1]) > rate(bands[-1:])):
            off = sum(c[1] * (rate([c]) - r) ** 2 for g, r in zip(groups, rates) for c in g)
            ways.append((off, -len(groups), groups))
    best = min(ways, key=lambda w: w[:2])[2]
    return [([c[0] for c in g], sum(c[1] for c in g), sum(c[2] for c in g)) for g in best]


def points(rates):
    scale = np.floor(np.linspace(100, 10, len(rates)) + 0.5 + 1e-9).astype(int).tolist() if len(rates) > 1 else [55]
    return scale if rates[0] <= rates[-1] else list(reversed(scale))


def fit(features: pd.DataFrame, metrics: list[str], min_gini=0.10, max_rho=0.5, grid=(3, 6, 12)):
    f = features.copy()
    for m in metrics:
        f[m] = f[m].astype(float)
    train = f[f.split == "train"]
    bad = train.is_bad.astype(bool)
    g = {m: gini(train[m], bad) for m in metrics}
    strength = {m: (abs(g[m]) if g[m] is not None else None) for m in metrics}
    rho = {(a, b): spearman(train[a], train[b]) for i, a in enumerate(metrics) for b in metrics[i + 1:]}
    verdict, kept = {}, []
    for m in metrics:
        if strength[m] is None or strength[m] < min_gini:
            verdict[m] = "dropped_weak"
    for _, _, m in sorted((-strength[m], i, m) for i, m in enumerate(metrics) if m not in verdict):
        twin = next((k for k in kept if abs(rho.get((m, k), rho.get((k, m), 0.0))) >= max_rho), None)
        verdict[m] = "kept" if twin is None else "dropped_duplicate"
        if twin is None:
            kept.append(m)
    models = {}
    for m in metrics:
        cs = cuts(train[m])
        nb = len(cs) if (g[m] is not None and g[m] > 0) else 0
        bands = train[m].map(lambda x: band_of(x, cs, nb))
        counts = [(b, int((bands == b).sum()), int(((bands == b) & bad).sum())) for b in range(len(cs) + 1)]
        merged = merge(counts)
        pts = points([nb_ / n for _, n, nb_ in merged])
        final = []
        for i, ((orig, n, nbad), p) in enumerate(zip(merged, pts)):
            lo = cs[min(orig) - 1] if (i > 0 and min(orig) > 0) else None
            hi = cs[max(orig)] if (i < len(merged) - 1 and max(orig) < len(cs)) else None
            final.append((lo, hi, n, nbad, p, orig))
        null_final = next(i for i, fb in enumerate(final) if nb in fb[5])
        models[m] = (final, null_final)
        if verdict[m] == "kept" and len(final) < 2:
            verdict[m] = "dropped_weak"
    kept = [m for m in metrics if verdict[m] == "kept"]
    total = sum(strength[m] for m in kept)
    weight = {m: strength[m] / total for m in kept}
    avg = {m: sum(n * p for _, _, n, _, p, _ in models[m][0]) / sum(n for _, _, n, _, _, _ in models[m][0]) for m in kept}

    def band_points(m, x):
        final, null_final = models[m]
        if x is None or (isinstance(x, float) and math.isnan(x)):
            return final[null_final][4]
        for lo, hi, _, _, p, _ in final:
            if (lo is None or x > lo) and (hi is None or x <= hi):
                return p
        raise AssertionError("no band")

    def score(frame, k):
        total_ = np.zeros(len(frame))
        for m in kept:
            bp = np.array([band_points(m, x) for x in frame[m]], dtype=float)
            mo = frame.months_observed.to_numpy(dtype=float)
            total_ = total_ + weight[m] * (avg[m] + (bp - avg[m]) * (mo / (mo + k)))
        return total_

    def score_gini(s, b):
        sg, sb = s[~b], s[b]
        wins2 = sum(int((x > sb).sum()) * 2 + int((x == sb).sum()) for x in sg)
        return (wins2 - len(sg) * len(sb)) / (len(sg) * len(sb))

    bad_np = bad.to_numpy()
    k_gini = {k: score_gini(score(train, k), bad_np) for k in grid}
    chosen = grid[0]
    for k in grid[1:]:
        if k_gini[k] > k_gini[chosen] + 1e-9:
            chosen = k
    s = score(train, chosen)
    cut = grade_thresholds(pd.Series(s), pd.Series(bad_np))
    return {
        "verdict": verdict,
        "weight": weight,
        "bands": {m: [(lo, hi, p) for lo, hi, _, _, p, _ in models[m][0]] for m in kept},
        "k": chosen,
        "cuts": cut,
        "score": lambda frame: score(frame, chosen),
    }


def grade_thresholds(score, is_bad):
    """Approval line (C) and grade thresholds, read off a table with one row per score decile."""
    ranked = score.sort_values(ascending=False, ignore_index=True)

    def at_share(values, part, parts):
        return values.iloc[max(0, -(-part * len(values) // parts) - 1)]

    floors = pd.Series([at_share(ranked, d, 10) for d in range(1, 11)])
    decile = np.searchsorted(-floors, -score, side="left")  # first decile whose floor the score reaches
    table = pd.DataFrame({"decile": decile, "bad": is_bad}).groupby("decile").bad.mean()
    good = table[(table < is_bad.mean()).cummin()]
    line = floors[good.index[-1]] if len(good) else ranked[0]
    above, below = ranked[ranked >= line], ranked[ranked < line].reset_index(drop=True)
    exact = pd.Series({"A": at_share(above, 1, 3), "B": at_share(above, 2, 3), "C": line, "D": at_share(below, 1, 2) if len(below) else line})
    softened = exact.map(lambda x: (x + ranked[ranked < x].max()) / 2 if (ranked < x).any() else x)
    return {**softened, "D": min(softened["D"], softened["C"])}

"""Operator behaviour on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorewright.functions.dates import birth_number_parts, yymmdd_to_date
from scorewright.functions.numeric import round_half_away, round_ratio
from scorewright.functions.ranking import ntile, prefix_counts, row_numbers
from scorewright.operators import expert, fit
from scorewright.operators.fit import Band, MetricModel, band_points, merge_monotonic, select_metrics
from scorewright.sources.raw_files import K_SYMBOL_CODES, translate_codes
from tests import bruteforce


def test_dates_and_birth_numbers(spark):
    df = spark.createDataFrame([("930705", "706213"), ("930705xyz", " 450204 ")], "d string, b string")
    birth, gender = birth_number_parts(F.col("b"))
    rows = df.select(yymmdd_to_date(F.col("d")).alias("d"), birth.alias("bd"), gender.alias("g")).collect()
    assert rows[0]["d"] == dt.date(1993, 7, 5)
    assert (rows[0]["bd"], rows[0]["g"]) == (dt.date(1970, 12, 13), "F")
    assert rows[1]["d"] == dt.date(1993, 7, 5)
    assert (rows[1]["bd"], rows[1]["g"]) == (dt.date(1945, 2, 4), "M")


def test_code_translation(spark):
    df = spark.createDataFrame([("SANKC. UROK",), (" ",), ("  NEW CODE ",), (None,)], "k string")
    got = [r[0] for r in df.select(translate_codes(F.col("k"), K_SYMBOL_CODES)).collect()]
    assert got == ["penalty_interest", None, "NEW CODE", None]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8, 1.005), (-1, 8, -2.675), (5, 2, 0.125), (-5, 2, 2.5)], "n long, d long, x double")
    rows = df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("r"), round_half_away(F.col("x"), 2).alias("h")).collect()
    assert [r["r"] for r in rows] == [0.13, -0.13, 2.5, -2.5]
    assert [r["h"] for r in rows] == [1.01, -2.68, 0.13, 2.5]


def _gini(spark, xs, ys):
    df = spark.createDataFrame(
        [(i, "train", bool(y), float(x) if x is not None else None) for i, (x, y) in enumerate(zip(xs, ys))],
        "loan_id long, split string, is_bad boolean, m double",
    )
    return fit.metric_gini(df, ["m"]).first()["gini_train"]


def test_metric_gini_vectors(spark):
    assert _gini(spark, [1, 2, 3, 4], [0, 0, 1, 1]) == pytest.approx(1.0)
    assert _gini(spark, [1, 1], [0, 1]) == pytest.approx(0.0)
    assert _gini(spark, [1, None, 3], [0, 1, 1]) == pytest.approx(1.0)
    assert _gini(spark, [1, 2, 3, 4], [1, 1, 0, 0]) == pytest.approx(-1.0)
    assert _gini(spark, [0.05, 0.03, -0.01, -0.005, -0.04], [0, 0, 0, 1, 1]) == pytest.approx(-2 / 3)
    assert _gini(spark, [1, 2], [0, 0]) is None


def test_metric_gini_matches_pair_counting(spark):
    rng = random.Random(5)
    xs = [rng.choice([None, rng.randint(0, 6)]) for _ in range(80)]
    ys = [rng.random() < 0.3 for _ in range(80)]
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None]
    bad = [x for x, y in pairs if y]
    good = [x for x, y in pairs if not y]
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    expected = 2 * wins / (len(bad) * len(good)) - 1
    assert _gini(spark, xs, ys) == pytest.approx(expected)


def test_rank_correlation_reversed(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, 2.0, 2.0), (3, 3.0, 1.0), (4, None, 5.0)], "loan_id long, a double, b double")
    row = fit.rank_correlation(df, ["a", "b"]).first()
    assert row["n"] == 3
    assert row["spearman"] == pytest.approx(-1.0)


def test_rank_correlation_constant_side_is_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, 1.0, 2.0), (3, 1.0, 1.0)], "loan_id long, a double, b double")
    assert fit.rank_correlation(df, ["a", "b"]).first()["spearman"] == 0.0


def test_quantile_cuts_leave_no_empty_band(spark):
    vals = [0, 0, 0, 0, 0, 0, 1, 2]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "loan_id long, m double")
    rows = fit.quantile_cuts(df, ["m"]).collect()
    assert [(r["cut_index"], r["cut"]) for r in rows] == [(0, 0.0)]


def test_band_assignment(spark):
    df = spark.createDataFrame([(10.0,), (1.0,), (None,)], "v double")
    got = [r[0] for r in df.select(fit.band_column(F.col("v"), [1.0, 5.0], 2)).collect()]
    assert got == [2, 0, 2]


def test_monotonic_merge_and_points():
    merged = merge_monotonic([(0, 4, 1), (1, 4, 0), (2, 4, 3)])
    assert [m[0] for m in merged] == [(0, 1), (2,)]
    assert band_points([nb / n for _, n, nb in merged]) == [100, 10]
    assert band_points([0.0, 0.5, 1.0]) == [100, 55, 10]
    assert band_points([0.0, 0.25, 0.5, 0.75]) == [100, 70, 40, 10]
    assert band_points([0.75, 0.5, 0.25, 0.0]) == [10, 40, 70, 100]
    assert band_points([0.3]) == [55]


def test_merged_bands_are_the_closest_in_order():
    pick = random.Random(9)
    for _ in range(400):
        counts = [(i, n, pick.randint(0, n)) for i, n in enumerate(pick.choices((0, 1, 2, 3, 5, 8), k=pick.randint(1, 6)))]
        assert [(list(g), n, bad) for g, n, bad in merge_monotonic(counts)] == [w for w in bruteforce.merge(counts) if w[1]]
    for m in range(1, 7):
        assert band_points([i / 7 for i in range(m)]) == bruteforce.points(list(range(m)))


def test_select_metrics_greedy():
    out = select_metrics(["a", "b", "c", "d"], {"a": 0.3, "b": -0.5, "c": 0.05, "d": None}, {("a", "b"): 0.7})
    assert out["b"][0] == "kept"
    assert out["a"][:2] == ("dropped_duplicate", "b")
    assert out["c"][0] == "dropped_weak" and out["d"][0] == "dropped_weak"


def test_weights_from_strength():
    out = select_metrics(["a", "b"], {"a": -0.4, "b": 0.2}, {("a", "b"): 0.0})
    total = out["a"][2] + out["b"][2]
    assert out["a"][2] / total == pytest.approx(2 / 3)
    assert out["b"][2] / total == pytest.approx(1 / 3)


def test_grade_cutoffs_vector(spark):
    rows = [(float(90 + i % 10), i % 50 == 0) for i in range(100)] + [(float(30 + i % 20), i % 5 < 2) for i in range(100)]
    df = spark.createDataFrame(rows, "score_raw double, is_bad boolean")
    cut = fit.grade_cutoffs(df, 0.21)
    assert 49 < cut["approve_cutoff"] <= 90
    assert cut["grade_A"] == pytest.approx(95.5)
    assert cut["grade_B"] == pytest.approx(92.5)
    assert cut["grade_C"] == pytest.approx(69.5)
    assert cut["grade_D"] == pytest.approx(39.5)


def test_shrink_and_grades(spark):
    df = spark.createDataFrame([(100, 3.0), (100, 1e9)], "p int, m double")
    got = [r[0] for r in df.select(fit.shrink(F.col("p"), 60.0, F.col("m"), 6, True)).collect()]
    assert got[0] == pytest.approx(73.3333, abs=1e-4)
    assert got[1] == pytest.approx(100.0, abs=1e-4)
    params = {"grade_A": 80, "grade_B": 70, "grade_C": 60, "grade_D": 40}
    s = spark.createDataFrame([(85.0,), (60.0,), (59.9,), (10.0,)], "s double")
    assert [r[0] for r in s.select(fit.grade_expr(F.col("s"), params)).collect()] == ["A", "C", "D", "E"]


def test_band_lookup_matches_assignment(spark):
    mm = MetricModel("m", "payment", True, 0.3, 1.0, 1, 55.0, [Band(0, None, 2.0, 3, 0, 100), Band(1, 2.0, None, 3, 2, 10)])
    df = spark.createDataFrame([(1.0,), (2.0,), (2.5,), (None,)], "m double")
    assert [r[0] for r in df.select(fit.metric_band(mm, F.col("m"))).collect()] == [0, 0, 1, 1]


@pytest.mark.parametrize("rows_per_range", [3, 50, 2_000_000])
def test_ranked_scan_matches_global_window(spark, rows_per_range):
    rng = random.Random(rows_per_range)
    data = [(i, rng.choice(["a", "b"]), rng.randint(0, 30)) for i in range(300)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    got = {
        r["id"]: r["row_number"]
        for r in row_numbers(df, ["v", "id"], ["g"], rows_per_range=rows_per_range).collect()
    }
    w = Window.partitionBy("g").orderBy("v", "id")
    want = {r["id"]: r["rn"] for r in df.select("id", F.row_number().over(w).alias("rn")).collect()}
    assert got == want


def test_weighted_prefix_counts(spark):
    df = spark.createDataFrame([(1.0, 2), (2.0, 3), (5.0, 1)], "v double, n long")
    got = {r["v"]: r["below"] for r in prefix_counts(df, [], ["v"], "n", rows_per_range=1).collect()}
    assert got == {1.0: 0, 2.0: 2, 5.0: 5}


@pytest.mark.parametrize("n", [0, 1, 3, 4, 7, 10, 23])
def test_ntile_formula(spark, n):
    df = spark.createDataFrame([(i + 1, n) for i in range(n)], "rn long, n long")
    got = [r[0] for r in df.orderBy("rn").select(ntile(F.col("rn"), F.col("n"), 4)).collect()]
    q, r = divmod(n, 4)
    want = []
    for t in range(4):
        want += [t + 1] * (q + (1 if t < r else 0))
    assert got == want


def test_readers_see_only_complete_versions(spark, tmp_path):
    from scorewright.session import latest_published, mark_published, publish_root

    root = str(tmp_path / "out")
    first = publish_root(spark, root)
    spark.range(3).write.parquet(first + "/t")
    mark_published(spark, first)
    second = publish_root(spark, root)
    spark.range(5).write.parquet(second + "/t")
    assert latest_published(spark, root) == first
    mark_published(spark, second)
    assert latest_published(spark, root) == second
    assert spark.read.parquet(latest_published(spark, root) + "/t").count() == 5


def test_repeated_ledger_rows_count_once_in_monthly_totals(spark):
    day = dt.date(1997, 3, 5)
    rows = [(1, 7, day, "credit", Decimal("10.00"), Decimal("10.00")), (2, 7, day, "withdrawal", Decimal("4.00"), Decimal("6.00"))]
    ledger = spark.createDataFrame(rows + rows[:1], "trans_id long, account_id long, trans_date date, type string, amount decimal(12,2), balance decimal(12,2)")
    found = [tuple(r) for r in expert.account_months(ledger).collect()]
    assert found == [(7, dt.date(1997, 3, 1), 2, Decimal("10.00"), Decimal("4.00"), Decimal("6.00"), day)]


def test_a_task_removes_copies_among_a_bounded_number_of_rows(spark):
    from scorewright.sources.tables import exact_copies_removed

    rows = spark.range(3_000_000).selectExpr("id AS trans_id", "id % 100000 AS account_id")
    dealt = exact_copies_removed(rows, together=["account_id"])
    per_task = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 400_000 and per_task[1] == 3_000_000

"""Expert scores by date: checked against SQL over the tables as they stood on each date."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from scorewright.__main__ import main
from scorewright.operators import expert
from scorewright.plans import jobs
from scorewright.plans.oracles import oracle_queries
from scorewright.sources.tables import BANK_TABLES, KNOWN_SINCE

DATES = (dt.date(1995, 12, 31), dt.date(1997, 6, 15))


def known_points(folder, day):
    """The five criteria of every customer by SQL, with no row dated after ``day``."""
    db = duckdb.connect()
    for name in sorted(BANK_TABLES):
        rows = f"SELECT * FROM '{os.path.join(folder, name)}.parquet'"
        if name in KNOWN_SINCE:
            rows += f" WHERE {KNOWN_SINCE[name]} <= DATE '{day}'"
        if name == "disposition":
            rows += " WHERE account_id IN (SELECT account_id FROM bank_account)"
        db.execute(f"CREATE VIEW {name} AS {rows}")
    found = db.sql(oracle_queries()["composite_expert_score"].replace("1998-12-31", str(day)).replace("19981231", f"{day:%Y%m%d}"))
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_equal_those_of_the_tables_on_each_date(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = jobs.expert_score_history(spark, data, DATES).collect()
    for day in DATES:
        mine = {r.customer_id: (r.score_value, r.risk_grade) for r in found if r.as_of == day}
        expected = {}
        for r in known_points(data, day):
            x = None if r["composite_score"] is None else 300 + 5.5 * r["composite_score"]
            grade = None if x is None else next((g for g, floor in expert.GRADE_FLOORS if x >= floor - 1e-9), "E")
            expected[r["customer_id"]] = (None if x is None else int(x + 0.5 + 1e-9), grade)
        assert mine == expected and len(mine) > 10
    assert len(found) == sum(1 for r in found if r.as_of in DATES)


def test_a_run_replaces_only_its_own_dates(spark, sf001):
    jobs.expert_score_history(spark, sf001, DATES)
    before = {tuple(r) for r in jobs.stored_expert_scores(spark, sf001).collect()}
    again = jobs.expert_score_history(spark, sf001, [DATES[1], dt.date(1998, 12, 31)])
    assert {r.as_of for r in again.select("as_of").distinct().collect()} == {DATES[1], dt.date(1998, 12, 31)}
    stored = [tuple(r) for r in jobs.stored_expert_scores(spark, sf001).collect()]
    assert len(stored) == len(set(stored)) and before < set(stored)


def test_scores_are_exact_at_rounding_and_grade_limits(spark):
    rows = [(1, 100.0, 100.0, 100.0, 100.0, 100.0), (2, None, 55.0, 55.0, 55.0, 55.0), (3, None, None, 1.0, 1.0, 1.0), (4, 0.0, 200 / 3, 100 / 3, 70.0, 85.0), (5, 80.0, 80.0, 70.0, 55.0, 55.0)]
    criteria = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in expert.CRITERION_COLUMNS))
    found = {r.customer_id: (r.score_value, r.risk_grade) for r in expert.dated_scores(criteria, DATES[0]).collect()}
    # 4: 300 + 5.5 * (16.66... + 6.66... + 15.5) = 513.58; 5: 300 + 5.5 * 73 = 701.5, rounded away from zero
    assert found == {1: (850, "A"), 2: (603, "C"), 3: (None, None), 4: (514, "D"), 5: (702, "B")}


def test_command_line_takes_an_as_of_date(spark, sf001, tmp_path):
    version = main(["loan_servicing_status", sf001, str(tmp_path), "--as-of", "1996-12-31"])
    loans = spark.read.parquet(f"{version}/loan_servicing_status").count()
    assert 0 < loans < jobs.loan_servicing_status(spark, sf001).count()
    with pytest.raises(SystemExit):
        main(["score_loans", sf001, str(tmp_path), "--as-of", "1996-12-31"])

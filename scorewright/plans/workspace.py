"""Shared stages of the learned-scorecard flow, computed once per session and folder.

Most jobs start from the same stages: the per-loan, per-month summary of every
loan's ledger window, the feature table and the fitted model. A :class:`Workspace`
builds each once, writes the row-level ones to the shared folder (cutting lineage,
surviving lost executors) and hands the same stored tables to every job that asks,
until one of the bank tables changes: then all stages are built anew. Features, points
and scores go to a folder named after the input, as a new version that replaces what
:func:`latest_result` returns. The raw window rows are never stored; jobs that list them join lazily.
"""

from __future__ import annotations

import os
import threading
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import features as feat
from scorewright.operators.catalogue import FitParams
from scorewright.operators.fit import Scorecard, fit_scorecard
from scorewright.operators.scoring import score_loans, shrink_points
from scorewright.session import latest_published, mark_published, new_run_dir, path_state, publish_root, shared_dir
from scorewright.sources.account_history import AccountHistory, write_account_history
from scorewright.sources.tables import BANK_TABLES, BankTables, exact_copies_removed

_LOCK = threading.Lock()
_WORKSPACES: dict[tuple, "Workspace"] = {}
PUBLISHED_STAGES = ("loan_features", "loan_metric_points", "loan_score")


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at a new ``path`` (never written over) and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def results_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the shared storage that holds the published results for a data folder."""
    folder = data_dir.rstrip("/").partition("/version=")[0]  # all versions of a published folder share one place
    tag = f"{os.path.basename(folder)}-{zlib.crc32(folder.encode()):08x}"
    return os.path.join(shared_dir(spark), "scorewright", "results", tag)


def latest_result(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The newest published ``loan_features``, ``loan_metric_points`` or ``loan_score`` table."""
    return spark.read.parquet(latest_published(spark, os.path.join(results_dir(spark, data_dir), name)))


class Workspace:
    """Stages of one data folder, materialised on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, params: FitParams | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = BankTables(spark, data_dir)
        self.params = params or FitParams()
        self._publishes = params is None
        self._dir: str | None = None
        self._stages: dict[str, DataFrame] = {}
        self._model: Scorecard | None = None
        self._history: AccountHistory | None = None
        self.input_state: tuple = ()

    @property
    def work_dir(self) -> str:
        if self._dir is None:
            self._dir = new_run_dir(self.spark, "workspace")
        return self._dir

    def stage_path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def stage(self, name: str, build) -> DataFrame:
        """The stored stage ``name``, written from ``build()`` on first use."""
        return self._stage(name, build)

    def _stage(self, name: str, build) -> DataFrame:
        shared = getattr(self, "_shared_from", None)
        if shared is not None and name in SHARED_STAGES:
            return shared._stage(name, build)
        if name not in self._stages:
            if self._publishes and name in PUBLISHED_STAGES:
                version = publish_root(self.spark, os.path.join(results_dir(self.spark, self.data_dir), name))
                self._stages[name] = write_stage(build(), version)
                mark_published(self.spark, version)
            else:
                self._stages[name] = write_stage(build(), self.stage_path(name))
        return self._stages[name]

    # -- anchors and windows -------------------------------------------------

    def anchors(self) -> DataFrame:
        """Loans whose account exists, with the account's open date."""
        return feat.anchored_loans(self.tables.loan, self.tables.bank_account)

    def loan_keys(self) -> DataFrame:
        return self.tables.loan.select("loan_id", "account_id", "loan_date")

    def window(self, columns=feat.LEDGER_COLUMNS) -> DataFrame:
        """Every loan's 365-day lookback rows, each ``trans_id`` once per loan; lazy, never stored.

        Repeats are removed after the join, which leaves only the loans' own rows to shuffle.
        """
        return exact_copies_removed(feat.lookback_window(self.loan_keys(), self.tables.trans.select(*columns)))

    def months(self) -> DataFrame:
        """Per loan and month of its window: counts, sums, extremes, closing balance."""
        return self._stage("loan_month", lambda: feat.loan_month_summary(self.window()))

    def income_sources(self) -> DataFrame:
        """Per loan: distinct paying partners of incoming transfers in its window, which repeated rows don't change."""
        cols = ("trans_id", "account_id", "trans_date", "operation", "bank", "partner_account")
        ledger = feat.incoming_transfers(self.tables.trans.select(*cols))
        return self._stage("loan_income_sources", lambda: feat.income_sources(feat.lookback_window(self.loan_keys(), ledger)))

    def history(self) -> AccountHistory:
        """The ledger by month and monthly totals per account, to look back a year from any day."""
        if self._history is None:
            self._history = write_account_history(self.tables.trans, self.stage_path("account_history"))
        return self._history

    def features(self) -> DataFrame:
        """The point-in-time feature table, stored once."""
        t = self.tables
        return self._stage(
            "loan_features",
            lambda: feat.loan_features(
                t.loan,
                t.bank_account,
                t.disposition,
                t.bank_client,
                t.card,
                t.district,
                t.ledger_columns(*feat.LEDGER_COLUMNS),
                rows_per_range=self.params.rows_per_range,
                months=self.months(),
                sources=self.income_sources(),
            ),
        )

    def train(self) -> DataFrame:
        return self.features().where(F.col("split") == "train")

    # -- model and scores ------------------------------------------------------

    def model(self) -> Scorecard:
        if self._model is None:
            self._model = fit_scorecard(self.features(), self.params)
        return self._model

    def scored(self) -> DataFrame:
        """Scores of every feature row, with the unrounded ``score_raw`` kept."""
        return self._stage("loan_score", lambda: score_loans(self.features(), self.model(), keep_raw=True))

    def points(self) -> DataFrame:
        """Per-loan, per-metric band and shrunk points, stored once."""
        return self._stage("loan_metric_points", lambda: shrink_points(self.features(), self.model()))


SHARED_STAGES = ("loan_month", "loan_income_sources", "loan_features")


def workspace(spark: SparkSession, data_dir: str, params: FitParams | None = None) -> Workspace:
    """The session's workspace for ``data_dir`` and fit parameters (created on first call).

    Workspaces of the same folder with other parameters share the window and feature
    stages of the default one, so a second catalogue refits without rebuilding features.
    """
    app = spark.sparkContext.applicationId
    folder = data_dir.rstrip("/")
    state = tuple(path_state(spark, f"{folder}/{name}.parquet") for name in BANK_TABLES)

    def current(key: tuple, wanted: FitParams | None) -> Workspace:
        found = _WORKSPACES.get(key)
        if found is None or found.input_state != state:
            found = _WORKSPACES[key] = Workspace(spark, data_dir, wanted)
            found.input_state = state
        return found

    with _LOCK:
        base = current((app, folder, None), None)
        if params is None:
            return base
        ws = current((app, folder, params), params)
        ws._shared_from = base
        return ws


def forget(spark: SparkSession | None = None) -> None:
    """Drop cached workspaces (all, or those of one session)."""
    with _LOCK:
        for key in list(_WORKSPACES):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                del _WORKSPACES[key]

"""Candidate metrics of the learned scorecard and the fit's parameters."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MetricSpec:
    """A candidate metric: its feature column, criterion and handling flags.

    ``window`` metrics are computed from the lookback window and are pulled toward
    the average when few months were observed; ``binary`` metrics are 0/1 flags
    with the single cut 0.
    """

    name: str
    criterion: str
    window: bool = True
    binary: bool = False


# Criteria of the learned scorecard, in report order.
CRITERIA = ("payment", "income", "balance", "relationship", "demographics")

# Default catalogue, in tie-breaking order.
DEFAULT_CATALOGUE = (
    MetricSpec("penalty_events", "payment"),
    MetricSpec("negative_balance_events", "payment"),
    MetricSpec("min_balance", "balance"),
    MetricSpec("dti", "income"),
    MetricSpec("balance_volatility", "balance"),
)

# Every metric of the feature table, in tie-breaking order. Window-derived metrics that
# describe level or trend rather than events are not shrunk.
FULL_CATALOGUE = (
    MetricSpec("penalty_events", "payment"),
    MetricSpec("negative_balance_events", "payment"),
    MetricSpec("dti", "income"),
    MetricSpec("income_sources", "income", window=False),
    MetricSpec("monthly_inflow", "income", window=False),
    MetricSpec("balance_volatility", "balance"),
    MetricSpec("min_balance", "balance"),
    MetricSpec("balance_trend", "balance", window=False),
    MetricSpec("spend_to_income", "balance", window=False),
    MetricSpec("history_months", "relationship", window=False),
    MetricSpec("has_card", "relationship", window=False, binary=True),
    MetricSpec("joint_account", "relationship", window=False, binary=True),
    MetricSpec("age_at_loan", "demographics", window=False),
    MetricSpec("district_unemployment", "demographics", window=False),
)


@dataclass(frozen=True)
class FitParams:
    """Thresholds of the fit: minimum strength, maximum rank correlation, shrinkage grid, bands."""

    min_gini: float = 0.10
    max_correlation: float = 0.5
    shrink_grid: tuple[int, ...] = (3, 6, 12)
    bands: int = 4
    tie_margin: float = 1e-9
    rows_per_range: int = 2_000_000
    catalogue: tuple[MetricSpec, ...] = field(default=DEFAULT_CATALOGUE)

    @property
    def metric_names(self) -> list[str]:
        return [m.name for m in self.catalogue]

    def spec(self, name: str) -> MetricSpec:
        for m in self.catalogue:
            if m.name == name:
                return m
        raise KeyError(name)

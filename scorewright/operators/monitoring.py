"""Approximate summaries, drift monitoring and a logistic-regression benchmark.

The approximate operators trade exactness for one pass with small fixed-size
sketches per group (percentile sketches, HyperLogLog), for monitoring at a scale
where exact ranks are not needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numeric import finite_or_null
from scorewright.operators.fit import band_column, metric_long
from scorewright.sources.tables import clean_code

# Sketch accuracy of the approximate percentiles: rank error about n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Size of the distinct-count sketch, as a power of two; 14 gives a relative standard deviation below 1 %.
DISTINCT_SKETCH = 14


def approx_quantile_cuts(train: DataFrame, metrics: Sequence[str], bands: int = 4, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """``metric, k, cut``: approximate k/bands percentiles of each metric, repeats kept."""
    long = metric_long(train, metrics, with_split=False).where(F.col("value").isNotNull())
    fractions = [k / bands for k in range(1, bands)]
    g = long.groupBy("metric").agg(F.percentile_approx("value", fractions, accuracy).alias("cuts"))
    return g.select("metric", F.posexplode("cuts").alias("pos", "cut")).select(
        "metric", (F.col("pos") + 1).cast("int").alias("k"), "cut"
    )


def approx_income_sources(ledger: DataFrame, sketch: int = DISTINCT_SKETCH) -> DataFrame:
    """Approximate distinct paying partners of incoming transfers per account, whole history.

    The sketch of an account with few partners is a short list of their hashes and grows to
    its full size only with many partners, so memory follows the partners, not the accounts.
    """
    partner = F.trim(F.col("partner_account"))
    bank = F.coalesce(F.trim(F.col("bank")), F.lit(""))
    rows = ledger.where(
        (clean_code(F.col("operation")) == "transfer_in") & partner.isNotNull() & (partner != "0")
    ).select("account_id", F.concat(bank, F.lit("\u0000"), partner).alias("pair"))
    return rows.groupBy("account_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("pair", sketch)).cast("long").alias("estimate"))


def metric_drift(features: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Share of train and test loans per band of each metric (NULL values form band -1)."""
    entries = [
        F.struct(F.lit(m).alias("metric"), F.when(finite_or_null(F.col(m)).isNull(), F.lit(-1)).otherwise(band_column(finite_or_null(F.col(m)), cs, 0)).alias("band"))
        for m, cs in cuts.items()
    ]
    long = features.select("split", F.inline(F.array(*entries)))
    counts = long.groupBy("metric", "band").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    totals = features.agg(F.count_if(F.col("split") == "train").alias("t_train"), F.count_if(F.col("split") == "test").alias("t_test")).first()
    j = counts.withColumns({"t_train": F.lit(totals["t_train"]), "t_test": F.lit(totals["t_test"])})
    return j.select(
        "metric",
        F.col("band").cast("int").alias("band"),
        F.when(F.col("t_train") > 0, F.col("n_train") / F.col("t_train")).alias("train_share"),
        F.when(F.col("t_test") > 0, F.col("n_test") / F.col("t_test")).alias("test_share"),
    )


def logistic_scorecard(features: DataFrame, metrics: Sequence[str], max_iter: int = 100, reg: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Fit a logistic regression on train loans; returns ``(predictions, coefficients)``.

    Missing values are imputed with train medians and features standardised; the fit
    is MLlib's distributed L-BFGS. ``predictions`` has ``loan_id, split, is_bad,
    p_bad`` for every loan.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    base = features.select(
        "loan_id", "split", "is_bad", F.col("is_bad").cast("double").alias("label"),
        *[finite_or_null(F.col(m)).alias(m) for m in metrics],
    )
    imputed = [f"{m}_filled" for m in metrics]
    pipe = Pipeline(
        stages=[
            Imputer(inputCols=list(metrics), outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )
    fitted = pipe.fit(base.where(F.col("split") == "train"))
    pred = fitted.transform(base).select(
        "loan_id", "split", "is_bad", vector_to_array("probability")[1].alias("p_bad")
    )
    lr = fitted.stages[-1]
    spark = features.sparkSession
    coef = spark.createDataFrame(
        [(m, float(c)) for m, c in zip(metrics, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))],
        "term string, coefficient double",
    )
    return pred, coef

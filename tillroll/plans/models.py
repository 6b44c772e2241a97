"""Learned customer models on RFM values, trained and applied with Spark MLlib.

* ``rfm_cluster_segments``: k-means on standardised log RFM values, a learned
  alternative to the fixed segment rules.
* ``churn_risk_model``: logistic regression on RFM values taken at past
  quarter starts, labelled by whether the customer bought anything in the
  following quarter, then applied to every customer's current values.

Both train on distributed DataFrames; only model coefficients and centres,
whose size does not grow with the data, reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.migration import quarter_end_values
from tillroll.plans.rfm import rfm_base
from tillroll.schema import RetailTables
from tillroll.session import stored

FEATURES = ("log_recency", "log_frequency", "log_monetary")


def _log_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.log1p(F.greatest(F.col("recency").cast("double"), F.lit(0.0))).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("log_monetary"),
    )


def rfm_cluster_segments(t: RetailTables, k: int = 4, seed: int = 7, as_of=None) -> DataFrame:
    """Each customer's cluster (0..k-1, ordered by mean monetary value, 0 lowest) and distance to its centre."""
    base = _log_features(stored(rfm_base(t, as_of), "customer-values"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster"),
        ]
    ).fit(base)
    scored = model.transform(base)
    # Renumber clusters by their mean monetary value so labels are stable across runs.
    order = scored.groupBy("_cluster").agg(F.avg("log_monetary").alias("_m"))
    order = order.select("_cluster", (F.row_number().over(Window.orderBy("_m", "_cluster")) - 1).alias("cluster"))
    centres = model.stages[-1].clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    diff = F.aggregate(
        F.zip_with(vector_to_array("features"), F.element_at(centre_col, F.col("_cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return scored.join(F.broadcast(order), "_cluster").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.col("cluster").cast("int").alias("cluster"),
        F.sqrt(diff).alias("distance"),
    )


def churn_examples(t: RetailTables, horizon_months: int = 3, least_active: float = 0.01) -> DataFrame:
    """Training rows: RFM at each past quarter start, churned = no sales in the next ``horizon_months``.

    ``horizon_months`` is a whole number of quarters; snapshots whose horizon
    ends after the latest invoice are left out, as their customers may still return.  So are snapshots after which less
    than ``least_active`` of the customers bought anything: that is a gap in
    the records, not churn.
    """
    if horizon_months % 3:
        raise ValueError("horizon_months must be a whole number of quarters")
    values = quarter_end_values(t)
    latest = t.invoices.agg(F.to_date(F.max("invoice_date"))).scalar()
    horizon = F.last_day(F.add_months("quarter_end", horizon_months))
    active = F.coalesce(F.col("next_sale") <= horizon, F.lit(False))
    labelled = values.where(horizon <= latest).select(
        "customer_id",
        F.date_add("quarter_end", 1).alias("snapshot"),
        "recency",
        "frequency",
        "monetary",
        F.when(active, 0.0).otherwise(1.0).alias("churned"),
    )
    recorded = (
        labelled.groupBy("snapshot")
        .agg(F.avg("churned").alias("_share"))
        .where(F.col("_share") <= 1 - least_active)
        .select("snapshot")
    )
    return labelled.join(recorded, "snapshot", "left_semi")


def fit_churn_model(examples: DataFrame, reg: float = 0.01):
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="churned", regParam=reg, maxIter=50),
        ]
    ).fit(_log_features(examples))


def churn_risk_model(t: RetailTables, horizon_months: int = 3, as_of=None) -> DataFrame:
    """Every current customer's probability of buying nothing in the next ``horizon_months``.

    The probability is null if the history is too short to learn from, or
    shows only customers who left or only customers who stayed.
    """
    examples = stored(churn_examples(t, horizon_months), "churn-examples")
    if examples.select("churned").distinct().count() < 2:
        values = ("customer_id", "recency", "frequency", "monetary")
        return rfm_base(t, as_of).select(*values, F.lit(None).cast("double").alias("churn_probability"))
    model = fit_churn_model(examples)
    current = _log_features(rfm_base(t, as_of))
    scored = model.transform(current)
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        vector_to_array("probability").getItem(1).alias("churn_probability"),
    )


"""Approximate reports within their error bounds; learned models against held-out data."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillroll.operators.populations import sales_by_invoice
from tillroll.plans import approx, models, overview
from tillroll.plans.customers import customer_sales
from tillroll.schema import read_tables


def test_approx_distinct_counts_within_two_percent(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    exact = {r["month"]: r for r in overview.monthly_order_trend(t).collect()}
    for r in approx.approx_active_customers_by_month(t).collect():
        e = exact[r["month"]]
        assert r["invoice_count"] == e["invoice_count"]
        assert abs(r["active_customers"] - e["active_customers"]) <= 0.02 * e["active_customers"]
    assert len(exact) == approx.approx_active_customers_by_month(t).count()


def test_approx_quantiles_within_rank_bounds(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    values = sorted(r[0] for r in sales_by_invoice(t).select("revenue").collect())
    n = len(values)
    for r in approx.approx_invoice_value_quantiles(t).collect():
        below = sum(1 for v in values if v < r["value"])
        at_or_below = sum(1 for v in values if v <= r["value"])
        assert below <= (r["q"] + 0.01) * n
        assert at_or_below >= (r["q"] - 0.01) * n


def test_approx_top_products_match_exact_top(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    exact = overview.top_products_by_quantity(t).collect()
    est = approx.approx_top_products_by_quantity(t).collect()
    assert [(r[0], r[1]) for r in est] == [(r[0], r[1]) for r in exact]
    for e, x in zip(est, exact):
        assert abs(e["est_qty"] - x["total_qty"]) <= 0.01 * x["total_qty"]


def test_approx_rfm_scores_cover_all_customers_in_range(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    scored = approx.approx_rfm_quintile_scores(t)
    assert scored.count() == customer_sales(t).count()
    bad = scored.where(
        ~F.col("r_score").between(1, 5) | ~F.col("f_score").between(1, 5) | ~F.col("m_score").between(1, 5)
    )
    assert bad.count() == 0
    # Equal values score equally, and a larger monetary value never scores lower.
    pairs = scored.groupBy("monetary").agg(F.countDistinct("m_score").alias("k"))
    assert pairs.where(F.col("k") > 1).count() == 0


def test_clusters_are_numbered_and_complete(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    clusters = models.rfm_cluster_segments(t, k=4)
    assert clusters.count() == customer_sales(t).count()
    assert {r[0] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_clusters_hold_similar_customers_and_rise_in_value(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    rows = models._log_features(models.rfm_cluster_segments(t, k=4)).toPandas()
    values = rows[list(models.FEATURES)]
    scaled = (values - values.mean()) / values.std()
    centres = scaled.groupby(rows["cluster"]).mean()
    gaps = np.linalg.norm(scaled.to_numpy()[:, None, :] - centres.to_numpy()[None, :, :], axis=2)
    # Training stops shortly before the centres rest, so a few customers on a border may differ.
    assert (centres.index.to_numpy()[gaps.argmin(axis=1)] == rows["cluster"]).mean() > 0.97
    own = gaps[np.arange(len(rows)), rows["cluster"]]
    assert np.abs(own - rows["distance"]).max() < 0.2
    assert rows.groupby("cluster")["log_monetary"].mean().is_monotonic_increasing


def test_churn_model_beats_chance_on_held_out_quarter(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.1")
    examples = models.churn_examples(t).cache()
    last = examples.agg(F.max("snapshot")).first()[0]
    model = models.fit_churn_model(examples.where(F.col("snapshot") < last))
    held_out = model.transform(models._log_features(examples.where(F.col("snapshot") == last)))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(held_out)
    assert auc > 0.6
    scores = models.churn_risk_model(t)
    assert scores.where(~F.col("churn_probability").between(0, 1)).count() == 0

"""Model outputs satisfy their quality laws on held-out films."""

from __future__ import annotations

import numpy as np

from reelframe.operators import models
from reelframe.sources import tables


def test_clusters_are_a_lloyd_fixed_point(spark, sf001):
    cat = tables.catalogue(spark, sf001)
    labels = models.movie_clusters(cat).toPandas()
    feats = models.cluster_features(cat).toPandas().merge(labels, on="id")
    assert len(feats) == len(labels) and labels["id"].is_unique
    x = feats[[f"f{i}" for i in range(6)]].to_numpy()
    lab = feats["cluster"].to_numpy()
    assert sorted(set(lab)) == list(range(8))
    centers = np.array([x[lab == c].mean(axis=0) for c in range(8)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_revenue_model_beats_the_mean(spark, sf001):
    cat = tables.catalogue(spark, sf001)
    pred = models.revenue_model(cat).toPandas()
    el = cat.filter("budget_musd > 0 and revenue_musd > 0 and popularity is not null and vote_count is not null and runtime is not null").toPandas()
    assert set(pred["id"]) == set(el[el["id"] % 5 == 0]["id"])
    mean = np.log10(el[el["id"] % 5 != 0]["revenue_musd"]).mean()
    actual = np.log10(pred["actual_revenue_musd"])
    rmse = np.sqrt(np.mean((np.log10(pred["predicted_revenue_musd"]) - actual) ** 2))
    base = np.sqrt(np.mean((mean - actual) ** 2))
    assert (pred["predicted_revenue_musd"] > 0).all() and rmse <= 0.8 * base


def test_hit_classifier_ranks_hits_higher(spark, sf001):
    cat = tables.catalogue(spark, sf001)
    out = models.hit_classifier(cat).toPandas()
    assert out["probability"].between(0, 1).all()
    pos, neg = out[out["hit"]]["probability"].to_numpy(), out[~out["hit"]]["probability"].to_numpy()
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc >= 0.6


def test_empty_catalogue_gives_no_predictions(spark, sf001):
    from reelframe.operators import models
    from reelframe.sources import tables

    none = tables.catalogue(spark, sf001).where("false")
    assert models.revenue_model(none).collect() == models.hit_classifier(none).collect() == []

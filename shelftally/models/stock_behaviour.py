"""Book stock forecasting and SKU clustering by movement pattern."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.reports.books import (
    compute_snapshot_deltas,
    snapshot_series_window,
    with_delivery_numbers,
)
from shelftally.session import run_concurrently
from shelftally.storage.scratch import (
    materialize,
    materialize_if_large,
    temporary_folder,
)

_FEATURE_COLUMNS = ("fall_share", "rise_share", "empty_share")
_GRID_STEPS = 32
_RESTARTS = 8


def forecast_book_stock(snapshots: DataFrame) -> DataFrame:
    """Forecast each series' ``predicted_qty`` for the table's latest day using only earlier days.

    Extrapolates from the previous quantity using the median change per delivery day. The median
    tracks steady sales and is robust to occasional, unpredictable receipts. Counting delivery days
    excludes days when the depot was closed.
    """
    numbered = with_delivery_numbers(snapshots)
    lagged = numbered.withColumns(
        {
            "last_qty": F.lag("qty").over(snapshot_series_window()),
            "days": F.col("delivery_no")
            - F.lag("delivery_no").over(snapshot_series_window()),
            "is_target": F.col("snapshot_date")
            == snapshots.agg(F.max("snapshot_date")).scalar(),
        }
    )
    series = lagged.groupBy("sku", "depot").agg(
        F.expr("median((qty - last_qty) / days) FILTER (WHERE NOT is_target) AS pace"),
        F.expr(
            "max(struct(snapshot_date, qty, last_qty, days)) FILTER (WHERE is_target) target"
        ),
    )
    return series.filter("target.last_qty IS NOT NULL").selectExpr(
        "sku",
        "depot",
        "target.snapshot_date",
        "target.last_qty",
        "target.qty AS actual_qty",
        "target.last_qty + coalesce(pace, 0) * target.days AS predicted_qty",
    )


def cluster_stock_behaviour(
    snapshots: DataFrame, segments: int = 4, min_snapshots: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster series by their decrease, increase and stockout rates; segment 0 is least active.

    Series are binned into a grid over the three rates, whose size is independent of the data.
    Weighted k-means with several restarts is cheap on this grid. Each series is then assigned to
    the centroid nearest to its exact rates.
    """
    features = materialize_if_large(
        compute_snapshot_deltas(snapshots)
        .groupBy("sku", "depot")
        .agg(
            F.expr("avg(int(movement < 0)) AS fall_share"),
            F.expr("avg(int(movement > 0)) AS rise_share"),
            F.expr("avg(int(qty <= 0)) AS empty_share"),
            F.count("*").alias("snapshots"),
        )
        .filter(F.col("snapshots") >= max(min_snapshots, 2))
        .drop("snapshots")
    )
    cell = F.array(
        *(F.round(F.col(name) * _GRID_STEPS) / _GRID_STEPS for name in _FEATURE_COLUMNS)
    )
    grid = features.groupBy(cell.alias("cell")).count()
    with temporary_folder(snapshots.sparkSession) as temp_dir:
        # At most (_GRID_STEPS + 1) ** 3 rows, sorted so results are reproducible for a given seed.
        cells = materialize(grid.repartition(1).sortWithinPartitions("cell"), temp_dir)
        if segments < 2 or cells.isEmpty():
            return features.withColumn("segment", F.lit(0))
        return features.withColumn(
            "segment", _nearest_centroid(_fit_best_kmeans(cells, segments, seed))
        )


def _fit_best_kmeans(cells: DataFrame, segments: int, seed: int) -> KMeansModel:
    points = cells.select(array_to_vector("cell").alias("features"), "count")
    # The default solver fails when there are fewer points than segments.
    make_kmeans = partial(KMeans, k=segments, weightCol="count", solver="row")
    estimators = (make_kmeans(seed=seed + restart) for restart in range(_RESTARTS))
    models = run_concurrently(
        cells.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _nearest_centroid(model: KMeansModel) -> Column:
    centroids = sorted(model.clusterCenters(), key=sum)
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {value:.17e}, 2)"
            for name, value in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )

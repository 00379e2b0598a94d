"""Customer segmentation with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, lit

from keepline.operators.preparation import spread_of
from keepline.session import parallel_map
from keepline.settings import SEED
from keepline.sources.scratch import materialize

SEGMENT_COLUMNS = ("tenure", "monthly_charges", "total_services")


def with_segments(
    df: DataFrame,
    columns: Sequence[str] = SEGMENT_COLUMNS,
    n_segments: int = 5,
    starts: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Add `segment_no`, the row's k-means cluster over the standardized columns, numbered in sorted centroid order.

    Many customers have identical feature values, so k-means is fitted on the distinct points, weighted by
    row count. It runs `starts` initializations in parallel and keeps the model with the lowest training cost.
    """
    df = materialize(df)
    scales = df.agg(*map(spread_of, columns)).first()
    scaled_columns = [
        col(column) / scale for column, scale in zip(columns, scales) if scale
    ]
    if not scaled_columns:
        return df.withColumn("segment_no", lit(0))
    distinct_points = df.groupBy(*columns).agg(
        count("*").cast("double").alias("weight")
    )
    points = materialize(
        distinct_points.select(
            array_to_vector(array(*scaled_columns)).alias("features"), "weight"
        )
    )

    def fit_k_means(run_index: int) -> KMeansModel:
        # The first run samples distinct points at random, which yields all centroids even when there are few points.
        init_mode = "k-means||" if run_index else "random"
        k_means = KMeans(
            k=n_segments,
            initMode=init_mode,
            seed=seed + run_index,
            maxIter=100,
            tol=1e-3,
            weightCol="weight",
        )
        return k_means.fit(points)

    best_model = min(
        parallel_map(df.sparkSession, fit_k_means, range(starts), starts),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    squared_distances = array(
        *(
            sum(
                (value - coord) * (value - coord)
                for value, coord in zip(scaled_columns, centroid)
            )
            for centroid in centroids
        )
    )
    return df.withColumn(
        "segment_no",
        (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
            "int"
        ),
    )

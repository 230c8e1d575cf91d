"""Cluster listings into market segments by size and price, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.sizing import materialize

SIZE_COLUMNS = ("accommodates", "bedrooms", "bathrooms")
FEATURE_COLUMNS = (*SIZE_COLUMNS, "log_price")


def segment_listings(listings: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign a `segment` to each current listing with non-null `SIZE_COLUMNS` and a positive price.

    `distance` is the Euclidean distance to the segment's centroid, computed on standardized features.
    """
    valid_df = listings.dropna(subset=list(SIZE_COLUMNS)).where(
        F.col("price_per_night") > 0
    )
    size_cols = (F.col(name).cast("double") for name in SIZE_COLUMNS)
    inputs_df = materialize(
        valid_df.select(
            "listing_id", *size_cols, F.ln("price_per_night").alias("log_price")
        )
    )

    stats = inputs_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in stats):
        return inputs_df.select(
            "listing_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    standardized = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    }
    points = inputs_df.withColumns(standardized).withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )

    # Spark would choose the block solver, which fails if it finds fewer initial centroids than `num_segments`.
    model = KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        maxIter=50,
        tol=0.01,
        seed=0,
    ).fit(points)
    clustered = model.transform(points)
    # The model's centroids lag the final assignments by one iteration, so recompute them (one row per segment).
    centroids = clustered.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURE_COLUMNS)
    ).alias("distance")
    return clustered.join(F.broadcast(centroids), "segment").select(
        "listing_id", "segment", distance
    )

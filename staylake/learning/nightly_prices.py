"""Predict a listing's nightly price from its type, location and size, using robust regression on log price."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.learning.features import log_scale, model_inputs, hash_features
from staylake.operators.sizing import materialize

NUM_FEATURES = 2**15
HOLDOUT_MODULUS = 5
# Huber loss is linear beyond these log-price residuals, which limits the influence of placeholders such as 99999.
# Fitted by iteratively reweighted least squares, using residuals from the median price, then from the first fit.
HUBER_DELTAS = (1.0, 0.3)


def estimate_prices(listings: DataFrame) -> DataFrame:
    """Return a `predicted_price` for every current listing. It is null only if there is no training data.

    Listings without a positive price get the `role` `unpriced`. Of the others, ids divisible by `HOLDOUT_MODULUS`
    are held out for evaluation (`test`), and the model is fitted on the rest (`train`).
    """
    price = F.col("price_per_night")
    role = (
        F.when(price.isNull() | (price <= 0), "unpriced")
        .when(F.col("listing_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    inputs = model_inputs(
        {
            name: log_scale(name, 16)
            for name in ("accommodates", "bedrooms", "bathrooms")
        },
        {name: name for name in ("property_type", "room_type", "city", "country")},
    )
    output_cols = ["listing_id", "role", "price_per_night"]
    inputs_df = materialize(
        listings.withColumns({"role": role, **inputs}).select(*output_cols, *inputs)
    )
    examples = hash_features(inputs_df, NUM_FEATURES).withColumn("label", F.ln(price))

    train_df = examples.where(F.col("role") == "train")
    train_count, median = train_df.agg(
        F.count("*"), F.percentile_approx("label", 0.5)
    ).first()
    if not train_count:
        return inputs_df.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_price")
        )
    ridge = LinearRegression(
        regParam=1 / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=50,
        tol=1e-4,
        weightCol="weight",
    )
    predictions = train_df.withColumn("prediction", F.lit(median))
    for delta in HUBER_DELTAS:
        weight = delta / F.greatest(
            F.abs(F.col("label") - F.col("prediction")), F.lit(delta)
        )
        model = ridge.fit(
            predictions.select("features", "label", weight.alias("weight"))
        )
        predictions = model.transform(train_df)
    return model.transform(examples).select(
        *output_cols, F.exp("prediction").alias("predicted_price")
    )

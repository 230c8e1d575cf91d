"""Feature engineering helpers that turn raw columns into non-null, bounded model inputs."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.clock import as_column
from staylake.functions.rentals import normalize_label


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip the value to `[low, high]`, preserving nulls."""
    value = as_column(value).cast("double")
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_scale(value: Column | str, high: float) -> Column:
    """Clip a count or amount to `[0, high]`, then apply `log1p`."""
    return F.log1p(clip(value, 0, high))


def floor_to_step(value: Column, step: float) -> Column:
    """Round the value down to a multiple of `step`."""
    return F.floor(value / step) * step


def model_inputs(
    numeric: Mapping[str, Column], categorical: Mapping[str, Column | str]
) -> dict[str, Column]:
    """Build the `x_*` input columns. Null numbers are imputed as 0, with a missing indicator for the model to learn."""
    inputs = {
        f"x_{name}": F.coalesce(normalize_label(column), F.lit(""))
        for name, column in categorical.items()
    }
    for name, column in numeric.items():
        inputs[f"x_{name}"] = F.zeroifnull(column)
        inputs[f"x_{name}_missing"] = column.isNull().cast("double")
    return inputs


def hash_features(df: DataFrame, num_features: int) -> DataFrame:
    """Hash the `model_inputs` columns into a fixed-size `features` vector, which avoids building a vocabulary."""
    input_cols = [name for name in df.columns if name.startswith("x_")]
    return FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=num_features
    ).transform(df)

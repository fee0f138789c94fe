"""Feature engineering and training utilities shared by the predictive models.

Model size is independent of the data. Categorical features are hashed into a fixed-size vector,
and id columns, whose cardinality is unbounded, are target-encoded from the training rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, log1p, when, zeroifnull

from mealdesk.functions.columns import ColumnOrName, as_column, is_finite
from mealdesk.operators.joins import lookup
from mealdesk.sources.workspace import materialize

# Default split date: models train on earlier data and predict from this day onward.
PREDICTION_START_DAY = "20240301"

# Hyperparameters shared by all linear models: light regularization and few iterations.
TRAINING_PARAMS = {"regParam": 0.01, "maxIter": 25, "tol": 1e-5}

_NUM_HASHED_FEATURES = 2**12

# Pseudo-count that smooths each id's target encoding towards the global mean.
_PRIOR_ROWS = 10


@dataclass(frozen=True)
class Features:
    """The categorical, numeric and id features of a model."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)
    ids: Sequence[str] = ()


@dataclass(frozen=True)
class Examples:
    """Training and prediction datasets, each with a ``features`` vector column.

    Only ``training`` has a ``label``. ``mean_label`` is None if the training set is empty.
    """

    training: DataFrame
    unseen: DataFrame
    mean_label: float | None


def columns(*names: str) -> dict[str, Column]:
    """Map each name to its column, for use as an untransformed feature."""
    return {name: F.col(name) for name in names}


def log_scaled(column: ColumnOrName) -> Column:
    """Apply log1p to limit the influence of outliers. Negative or non-finite values become null."""
    value = as_column(column)
    return when((value >= 0) & is_finite(value), log1p(value))


def make_examples(
    df: DataFrame,
    features: Features,
    label: Column,
    is_unseen: Column,
    keep_cols: Sequence[str],
) -> Examples:
    """Encode and split ``df``. Unseen rows retain ``keep_cols``; their labels are never used."""
    categorical = {
        f"_is_{name}": col.cast("string") for name, col in features.categories.items()
    }
    numeric = {
        f"_size_{name}": col.cast("double") for name, col in features.numbers.items()
    }
    null_indicators = {
        f"_lacks_{name}": col.isNull() for name, col in features.numbers.items()
    }
    inputs = {**categorical, **numeric, **null_indicators}
    encoded = df.select(
        *dict.fromkeys([*keep_cols, *features.ids]),
        *(col.alias(name) for name, col in inputs.items()),
        is_unseen.alias("is_unseen"),
        when(~is_unseen, label).cast("double").alias("label"),
    ).transform(materialize, "examples")

    train_df = encoded.filter(F.col("label").isNotNull())
    mean_label, *means = train_df.agg(
        *(avg(name) for name in ["label", *numeric])
    ).first()
    # FeatureHasher skips nulls, which after centring is equivalent to mean imputation.
    centred = {name: F.col(name) - (mean or 0.0) for name, mean in zip(numeric, means)}
    encoded = encoded.withColumns(centred)
    for name in features.ids:
        encoded = _with_target_encoding(encoded, train_df, name, mean_label or 0.0)
    if features.ids:
        # Fitting plans its input several times, so materialize to avoid recomputing the joins.
        encoded = materialize(encoded, "examples_with_records")

    hasher = FeatureHasher(
        inputCols=[*inputs, *(f"_record_{name}" for name in features.ids)],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    hashed = hasher.transform(encoded)
    return Examples(
        training=hashed.filter(F.col("label").isNotNull()).select("features", "label"),
        unseen=hashed.filter("is_unseen").select(*keep_cols, "features"),
        mean_label=mean_label,
    )


def _with_target_encoding(
    df: DataFrame, train_df: DataFrame, id_col: str, mean_label: float
) -> DataFrame:
    """Add a smoothed leave-one-out target encoding of ``id_col``, centred on ``mean_label``."""
    deviation = F.col("label") - mean_label
    stats = train_df.groupBy(id_col).agg(
        F.sum(deviation).alias("_sum"), count("*").alias("_n")
    )
    other_count = F.col("_n") - deviation.isNotNull().cast("int")
    encoding = (F.col("_sum") - zeroifnull(deviation)) / (other_count + _PRIOR_ROWS)
    return lookup(df, stats, [id_col]).select(
        *df.columns, encoding.alias(f"_record_{id_col}")
    )


def predict_probability(examples: Examples) -> DataFrame:
    """Score unseen rows with the ``probability`` of label 1, or 0.5 without training data."""
    if examples.mean_label is None:
        return examples.unseen.drop("features").withColumn("probability", lit(0.5))
    model = LogisticRegression(family="binomial", **TRAINING_PARAMS).fit(
        examples.training
    )
    return model.transform(examples.unseen).select(
        *examples.unseen.drop("features").columns,
        vector_to_array("probability")[1].alias("probability"),
    )

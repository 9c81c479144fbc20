"""Boosted trees over profile features, bundled with the training means used for imputation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numeric import clamp
from starcast.models.boosting import LABEL, fit_trees
from starcast.models.tree_growth import BoostingParams
from starcast.models.trees import TreeEnsemble
from starcast.operators.features import ProfileFeatures
from starcast.operators.imputation import (
    FillValues,
    compute_column_means,
    fill_missing,
    filled,
)
from starcast.sources.outputs import write_table
from starcast.sources.scratch import materialize


@dataclass(frozen=True)
class ProfileModel:
    """Predicts the star rating of a user-business pair from their profile features.

    Features whose fill value is None are passed to the trees without imputation.
    """

    trees: TreeEnsemble
    fill_values: FillValues

    @classmethod
    def fit(
        cls,
        ratings_df: DataFrame,
        profiles: ProfileFeatures,
        features: Sequence[str],
        params: BoostingParams,
    ) -> "ProfileModel":
        """Fit to the rating scores, imputing missing features with their training means."""
        train_df = materialize(
            profiles.attach(ratings_df, features).select(*features, LABEL), "training"
        )
        return cls.fit_rows(train_df, compute_column_means(train_df, features), params)

    @classmethod
    def fit_rows(
        cls, train_df: DataFrame, fill_values: FillValues, params: BoostingParams
    ) -> "ProfileModel":
        """Fit to a DataFrame that already contains the feature columns named in ``fill_values``."""
        trees = fit_trees(
            fill_missing(train_df, fill_values), list(fill_values), params
        )
        return cls(trees, fill_values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileModel":
        """Load a model written by ``save``."""
        model_df = spark.read.parquet(path)
        features, fill_values = model_df.select("features", "fill_values").first()
        return cls(TreeEnsemble.from_table(model_df), dict(zip(features, fill_values)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, feature order and fill values as a single Parquet row."""
        ordered_values = [self.fill_values[name] for name in self.features]
        fill_values = F.lit(ordered_values).cast("array<double>")
        write_table(
            self.trees.to_table(spark).withColumn("fill_values", fill_values), path
        )

    @property
    def features(self) -> Sequence[str]:
        return self.trees.features

    def prediction(self) -> Column:
        """Return the prediction column, clamped to the rating scale.

        Missing features are imputed with the training means, so each row is scored independently.
        """
        return clamp(self.raw_output())

    def raw_output(self) -> Column:
        """Return the unclamped prediction column."""
        return self.trees.prediction(self.inputs())

    def inputs(self) -> list[Column]:
        """Return the imputed feature columns in model order."""
        return [filled(name, self.fill_values[name]) for name in self.features]

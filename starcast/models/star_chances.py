"""Probabilities for each star level, exposing likely 1- and 5-star ratings that a mean hides.

One boosted model per level is fitted to a one-vs-rest indicator label. Squared error is a proper
scoring rule (Brier, 1950), so each model's output estimates a probability. All five models are
trained in the same passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numeric import MAX_STARS, MIN_STARS, clamp
from starcast.models.boosting import LABEL, Candidate, fit_candidates
from starcast.models.tree_growth import BoostingParams
from starcast.models.trees import TreeEnsemble

STAR_LEVELS = range(int(MIN_STARS), int(MAX_STARS) + 1)
PROBABILITY_COLUMNS = [f"p_{level}" for level in STAR_LEVELS]

PROBABILITY_BOOSTING = BoostingParams(
    n_trees=150, max_depth=4, learning_rate=0.03, overlap=True, min_leaf_rows=50
)

# Floor for raw model outputs, which can be negative. No level should have zero probability.
_MIN_WEIGHT = 0.002


def star_level(stars: Column) -> Column:
    """Round a star rating down to an integer and clamp it to the rating scale."""
    return clamp(F.floor(stars)).cast("int")


@dataclass(frozen=True)
class StarChances:
    """A one-vs-rest classifier with one model for each of the ``STAR_LEVELS``."""

    models: Sequence[TreeEnsemble]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        params: BoostingParams = PROBABILITY_BOOSTING,
    ) -> "StarChances":
        """Fit one model per star level, deriving the labels from the ``score`` column."""
        level_col = star_level(F.col(LABEL))
        labels = {
            f"is_level_{level}": (level_col == level).cast("double")
            for level in STAR_LEVELS
        }
        candidates = [Candidate(features, params, label=name) for name in labels]
        return cls(fit_candidates(df.withColumns(labels), candidates))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``PROBABILITY_COLUMNS`` and ``likeliest_stars``.

        Probabilities are positive and sum to 1. Ties resolve to the lower star level.
        """
        weights = (
            F.greatest(model.prediction(), F.lit(_MIN_WEIGHT)) for model in self.models
        )
        total = sum(map(F.col, PROBABILITY_COLUMNS))
        probabilities = F.array(*PROBABILITY_COLUMNS)
        top_level = (
            F.array_position(probabilities, F.array_max(probabilities))
            - 1
            + STAR_LEVELS.start
        )
        return (
            df.withColumns(dict(zip(PROBABILITY_COLUMNS, weights)))
            .withColumns({name: F.col(name) / total for name in PROBABILITY_COLUMNS})
            .withColumn("likeliest_stars", top_level.cast("int"))
        )

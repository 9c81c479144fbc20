"""Tests for fits that alternate between users and businesses without reshuffling the ratings."""

import pytest
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, USER
from starcast.operators import id_codes
from starcast.operators.baselines import BiasModel
from starcast.operators.matrix import RatingMatrix
from tests.traffic import (
    have_no_string_columns,
    create_synthetic_ratings,
    record_scratch_tables,
)


@pytest.fixture
def matrix(spark, as_if_huge, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return RatingMatrix.of(create_synthetic_ratings(spark))


def test_biases_are_exact_with_hot_keys_and_hash_collisions(matrix, monkeypatch):
    original_hash = id_codes._hashed
    scratch_tables = record_scratch_tables(monkeypatch)
    monkeypatch.setattr(
        id_codes, "_hashed", lambda c, n: original_hash(c, n) if n else F.length(c)
    )
    model = BiasModel.fit(matrix, sweeps=2)
    assert matrix.by_business.salts > 1 and have_no_string_columns(
        scratch_tables["offsets"]
    )

    ratings = matrix.latest.toPandas()
    other_bias = 0
    expected = {}
    for key, damping in [(BUSINESS, 5), (USER, 2)] * 2:
        residuals = (ratings.score - ratings.score.mean() - other_bias).groupby(
            ratings[key]
        )
        expected[key] = (residuals.sum() / (residuals.size() + damping)).to_dict()
        other_bias = ratings[key].map(expected[key])
    assert dict(model.users.collect()) == pytest.approx(expected[USER])
    assert dict(model.businesses.collect()) == pytest.approx(expected[BUSINESS])

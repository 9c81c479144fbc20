"""Lazily loaded, cleaned job inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.cleaning import (
    extract_ground_truth,
    clean_ratings,
    clean_requests,
)
from starcast.operators.evaluation import with_ground_truth
from starcast.operators.features import FINAL_FEATURES, ProfileFeatures
from starcast.operators.matrix import RatingMatrix
from starcast.operators.requested_pairs import IndexedPairs, RequestedPairs
from starcast.settings import files_per_batch
from starcast.sources.fingerprints import Fingerprint, fingerprint
from starcast.sources.schemas import SCHEMAS
from starcast.sources.tables import read_table, stream_table, resolve_table_path


@dataclass(frozen=True)
class DataFolder:
    """A folder of input tables.

    Attributes:
        path: Path to the folder.
        elsewhere: Path overrides for tables stored outside the folder.
        renamed: Per-table mapping from schema field names to the names used in the source files.
    """

    path: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := {*self.elsewhere, *self.renamed} - set(SCHEMAS):
            raise ValueError(
                f"unknown tables {sorted(unknown)}; known are {sorted(SCHEMAS)}"
            )


Data = str | DataFolder

# Tables used to train a tree model on profile features.
TRAINING_TABLES = ("ratings", "businesses", "user_profiles", "checkins")


class Inputs:
    """Lazy access to the tables in a data folder. Only the tables a job reads need to exist."""

    def __init__(self, spark: SparkSession, data: Data):
        self.spark = spark
        self._folder = data if isinstance(data, DataFolder) else DataFolder(str(data))
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return a raw table, before any cleaning."""
        if name not in self._tables:
            column_mapping = self._folder.renamed.get(name)
            self._tables[name] = read_table(
                self.spark, self._path(name), name, column_mapping
            )
        return self._tables[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        n_files = files_per_batch(self.spark)
        column_mapping = self._folder.renamed.get(name)
        return stream_table(self.spark, self._path(name), name, n_files, column_mapping)

    def fingerprint(self, *names: str, settings: object = None) -> Fingerprint:
        """Compute a fingerprint of the named raw tables and the job settings."""
        return fingerprint(*map(self.raw, names), settings=settings)

    @cached_property
    def ratings(self) -> DataFrame:
        return clean_ratings(self.raw("ratings"))

    @cached_property
    def requests(self) -> DataFrame:
        return clean_requests(self.raw("request_pairs"))

    @cached_property
    def truth(self) -> DataFrame:
        return extract_ground_truth(self.raw("holdout_ratings"))

    @cached_property
    def labelled_requests(self) -> DataFrame:
        """Requests with a ``truth`` column, which predictors pass through but never read."""
        return with_ground_truth(self.requests, self.truth)

    @cached_property
    def matrix(self) -> RatingMatrix:
        return RatingMatrix.of(self.ratings)

    @cached_property
    def requested_pairs(self) -> RequestedPairs:
        return RequestedPairs(self.requests, self.matrix)

    @cached_property
    def numbered_pairs(self) -> IndexedPairs:
        return IndexedPairs(self.requests, self.ratings)

    @property
    def sides(self) -> dict[str, DataFrame]:
        """The training and request datasets to featurize, keyed by their labels in reports."""
        return {"train": self.ratings.drop("score"), "request": self.requests}

    def profiles(self, features: Sequence[str] = FINAL_FEATURES) -> ProfileFeatures:
        """Compute the given features for all users and businesses once, for reuse across joins."""
        checkins = self.raw("checkins") if "checkin" in features else None
        profiles = ProfileFeatures.of(
            self.raw("businesses"), self.raw("user_profiles"), checkins
        )
        return profiles.stored(features)

    def training_rows(self, features: Sequence[str] = FINAL_FEATURES) -> DataFrame:
        """Return ratings with the given features, imputing missing values with training means."""
        return self.profiles(features).filled(self.ratings, features)

    def _path(self, name: str) -> str:
        return self._folder.elsewhere.get(name) or resolve_table_path(
            self.spark, self._folder.path, name
        )

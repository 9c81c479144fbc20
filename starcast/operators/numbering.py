"""Replace string ids, which make up most of a shuffled row, with numeric indices for a whole job."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR, PAIR_KEY, USER
from starcast.concurrency import run_concurrently
from starcast.operators.id_codes import IdEncoding, build_id_encoding
from starcast.operators.skew import counted_join_key, look_up
from starcast.sources.scratch import materialize


class IdIndexer:
    """Assigns a numeric index to each user and business id in the given DataFrames.

    Indices preserve id order, so sorting and tie-breaking are unchanged. Null ids stay null.
    """

    def __init__(self, *dfs: DataFrame):
        pairs_df = reduce(DataFrame.union, (df.select(PAIR_KEY) for df in dfs))
        tasks = (partial(_build_id_index, pairs_df, name) for name in PAIR_KEY)
        user_index, business_index = run_concurrently(pairs_df.sparkSession, *tasks)
        self._sides = {
            BUSINESS: business_index,
            NEIGHBOUR: business_index,
            USER: user_index,
        }

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace ids with indices in rows of the indexed data. Only encoded ids are shuffled."""
        encodings = [self._sides[name] for name in (BUSINESS, USER)]
        encoded_df = df.withColumns(
            {encoding.name: encoding.code for encoding in encodings}
        )
        for encoding in encodings:
            encoded_df = encoding.key.join(
                encoded_df, encoding.ids.select(encoding.code, "_number")
            )
            encoded_df = encoded_df.drop(encoding.name).withColumnRenamed(
                "_number", encoding.name
            )
        return encoded_df.select(df.columns)

    def named(self, df: DataFrame) -> DataFrame:
        """Map user, business and neighbour indices back to the original ids."""
        id_cols = [name for name in df.columns if name in self._sides]
        lookup_dfs = (
            self._sides[name].ids.drop("n").toDF(f"_{name}", name) for name in id_cols
        )
        joined_df = look_up(df, *zip(id_cols, lookup_dfs))
        return joined_df.withColumns(
            {name: F.col(f"_{name}") for name in id_cols}
        ).select(df.columns)


def has_string_ids(df: DataFrame) -> bool:
    """Return whether both user and business ids are strings, which makes indexing worthwhile."""
    return all(dtype == "string" for _, dtype in df.select(PAIR_KEY).dtypes)


def _build_id_index(mentions: DataFrame, name: str) -> IdEncoding:
    counts_df = (
        mentions.groupBy(name).agg(F.count("*").alias("n")).dropna().orderBy(name)
    )
    index_df = materialize(
        counts_df.withColumn("_number", F.monotonically_increasing_id()), "numbers"
    )
    n_rows = index_df.agg(F.sum("n")).first()[0] or 0
    return build_id_encoding(
        index_df, name, "n", partial(counted_join_key, n_rows=n_rows)
    )

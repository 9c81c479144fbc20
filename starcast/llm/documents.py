"""Shared helpers for corpus operators: row keys, row removal and per-document column updates."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.stored import MaterializedTable, store
from starcast.operators.ranking import top_k

ID = "doc_id"
TEXT = "text"

# Replaces null ids so that they sort last.
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(docs: DataFrame) -> Column:
    """Return the text column, with nulls replaced by empty strings."""
    return F.coalesce(docs[TEXT].cast("string"), F.lit(""))


def valid_utf8_text(docs: DataFrame) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(docs))


def non_null_id(docs: DataFrame, column: str = ID) -> Column:
    """Return the id as a long, with nulls replaced by a sentinel that sorts last."""
    return F.coalesce(docs[column].cast("long"), F.lit(_NULL_ID_SENTINEL))


def plain_id(ranked: Column) -> Column:
    """Convert the sentinel id back to null; the inverse of ``non_null_id``."""
    return F.nullif(ranked, F.lit(_NULL_ID_SENTINEL))


def row_key(docs: DataFrame) -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows equal in id and text share it."""
    return F.struct(
        non_null_id(docs).alias("id"), F.xxhash64(docs[TEXT]).alias("text_hash")
    )


def drop_rows_by_key(docs: DataFrame, keys: MaterializedTable) -> DataFrame:
    """Drop the documents whose row key appears in the ``row`` column of ``keys``."""
    keys_df = keys.side
    return docs.join(keys_df, row_key(docs) == keys_df["row"], "left_anti")


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row from each group of duplicate documents.

    ``members`` holds the ``row`` key of every grouped row and flags the key to retain as ``kept``.
    If several rows share that key, the one whose JSON representation sorts first is retained.
    """
    key_stats = members.groupBy("row").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_keys = store(
        key_stats.filter(~F.col("kept") | (F.col("n") > 1)).drop("n"), "surplus"
    )
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    tied_keys = duplicate_keys.rows.filter("kept")
    if tied_keys.isEmpty():
        return unique_docs
    keyed_docs = docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc"))
    first_rows = top_k(
        keyed_docs.join(tied_keys, "row", "left_semi"),
        ["row"],
        [F.to_json("doc")],
        1,
        "rank",
    )
    return unique_docs.union(first_rows.select("doc.*"))


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``findings`` to the documents and set the columns ``build_columns`` derives.

    ``findings`` has the join key ``row`` and a value ``found``, which is null for unmatched documents.
    """
    existing_cols = {name.lower() for name in docs.columns}
    temp_col = next(
        name
        for n in range(len(existing_cols) + 1)
        if (name := f"found{n}") not in existing_cols
    )
    findings = findings.withColumnRenamed("found", temp_col)
    joined = docs.join(findings, row_key(docs) == findings["row"], "left").drop(
        findings["row"]
    )
    return joined.withColumns(dict(build_columns(F.col(temp_col)))).drop(temp_col)


def concat_excluding(parts: Column, excluded_indices: Column, separator: str) -> Column:
    """Concatenate the parts of a text, skipping those at the given zero-based indices."""

    def concat_parts(parts: Column) -> Column:
        included_indices = F.array_except(
            F.sequence(F.lit(0), F.size(parts) - 1), excluded_indices
        )
        return F.array_join(
            F.transform(included_indices, lambda i: parts[i]), separator
        )

    # Wrapping the parts in a one-element array evaluates them once instead of once per index.
    return F.transform(F.array(parts), concat_parts)[0]

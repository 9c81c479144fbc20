"""Remove boilerplate lines that occur on many distinct sites.

A line repeated within one site may be real content, but a line found on many sites is a notice, a
menu or a licence. Distinct sites per line are estimated with HyperLogLog sketches, which merge
before the shuffle and have a fixed size however common the line is. Only lines whose estimate is
within the error margin of the threshold are counted exactly. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import TEXT, concat_excluding, row_key, apply_findings
from starcast.llm.stored import MaterializedTable, store
from starcast.sources.scratch import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 10, sketch_bits: int = 12
) -> DataFrame:
    """Remove from every text the lines that occur on at least ``min_sites`` distinct sites.

    Returns every row with its ``text`` cleaned, and adds ``n_lines`` and ``n_removed``. Texts are
    split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns.
    Each sketch has ``2 ** sketch_bits`` registers; using fewer only means that more lines need an
    exact count.

    Blank lines are always kept. Null texts stay null and, like empty texts, have no lines; a text
    containing only boilerplate becomes empty. Null sites do not count towards the threshold, but
    their texts are still cleaned. Ids do not affect the result, and duplicate rows are preserved.
    Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    lines = materialize(_explode_line_hashes(docs, site), "lines")
    boilerplate = _find_boilerplate_hashes(lines, min_sites, sketch_bits)
    removals = (
        boilerplate.look_up(lines, "line", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("place").alias("found"))
    )
    return apply_findings(
        docs, materialize(removals, "removals"), _build_line_removal_columns
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(
        F.array().cast("array<string>")
    )


def _explode_line_hashes(docs: DataFrame, site: str) -> DataFrame:
    """Return one narrow row per non-blank line, with a 128-bit hash in place of its text."""
    content = F.btrim("content", F.lit(" \t\r"))
    site_hash = F.when(docs[site].isNotNull(), F.xxhash64(docs[site]))
    return (
        docs.select(
            row_key(docs).alias("row"), site_hash.alias("site"), docs[TEXT].alias(TEXT)
        )
        .select(
            "row",
            "site",
            F.posexplode(_split_lines(F.col(TEXT))).alias("place", "content"),
        )
        .filter(content != "")
        # Salted joins use ``id`` to spread the occurrences of a hot line across partitions.
        .select("row", "row.id", "site", "place", F.unhex(F.md5(content)).alias("line"))
    )


def _find_boilerplate_hashes(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> MaterializedTable:
    """Return the hashes of the lines that occur on at least ``min_sites`` distinct sites."""
    margin = min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy("line").agg(approx_site_count.alias("spread"))
    candidates = store(
        estimates.filter(F.col("spread") >= math.floor(min_sites - margin)), "spread"
    )

    is_above_margin = F.col("spread") > math.ceil(min_sites + margin)
    borderline = MaterializedTable(
        candidates.rows.filter(~is_above_margin).select("line"), candidates.n_rows
    )
    verified = (
        borderline.look_up(lines, "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("spread"))
        .filter(F.col("spread") >= min_sites)
    )
    return store(
        candidates.rows.filter(is_above_margin).union(verified).select("line"),
        "boilerplate",
    )


def _build_line_removal_columns(places: Column) -> dict[str, Column]:
    text = F.col(TEXT)
    cleaned = concat_excluding(_split_lines(text), places, "\n")
    return {
        TEXT: F.when(places.isNull(), text).otherwise(cleaned),
        "n_lines": F.size(_split_lines(text)).cast("long"),
        "n_removed": F.zeroifnull(F.array_size(places)).cast("long"),
    }

"""Connected components of the graph of linked businesses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR
from starcast.operators.co_ratings import symmetrize_links, canonicalize_links
from starcast.operators.similarity import drop_self_loops
from starcast.operators.skew import look_up
from starcast.sources.scratch import materialize


def connected_components(businesses: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(business_id, component_id, component_size)``, labelling components by smallest id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every business
    merges into its leader: the business with the lowest hash among itself and its neighbours. The
    graph shrinks by a constant factor each time, so even a long chain takes O(log n) iterations.
    """
    links = materialize(drop_self_loops(links.select(NEIGHBOUR_KEY)), "graph")
    leader_mappings = []
    while not links.isEmpty():
        leaders = materialize(
            _choose_leaders(links, seed=len(leader_mappings)), "leaders"
        )
        links = materialize(_contract_links(links, leaders), "graph")
        leader_mappings.append(leaders)

    # Resolve in reverse to join the smaller, later mappings first and the full business list once.
    *earlier_mappings, members = [
        businesses.select(BUSINESS, F.col(BUSINESS).alias("leader")),
        *leader_mappings,
    ]
    for leaders in reversed(earlier_mappings):
        members = materialize(_resolve_leaders(leaders, members), "members")

    components = members.groupBy("leader").agg(
        F.min(BUSINESS).alias("component_id"), F.count("*").alias("component_size")
    )
    return look_up(members, ("leader", components)).drop("leader")


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("id")
        )

    min_sort_key = F.min(F.least(build_sort_key(BUSINESS), build_sort_key(NEIGHBOUR)))
    return (
        symmetrize_links(links)
        .groupBy(BUSINESS)
        .agg(min_sort_key["id"].alias("leader"))
    )


def _contract_links(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate links."""
    links_with_leaders = look_up(
        links,
        *(
            (column, leaders.toDF(column, f"{column}_leader"))
            for column in NEIGHBOUR_KEY
        ),
    )
    return canonicalize_links(
        drop_self_loops(links_with_leaders.drop(*NEIGHBOUR_KEY).toDF(*NEIGHBOUR_KEY))
    )


def _resolve_leaders(leaders: DataFrame, later_leaders: DataFrame) -> DataFrame:
    """Replace each leader with the leader it merged into in a later iteration, if any."""
    joined_df = look_up(
        leaders, ("leader", later_leaders.toDF("leader", "later_leader"))
    )
    return joined_df.select(
        BUSINESS, F.coalesce("later_leader", "leader").alias("leader")
    )

"""Link prediction: suggest the links most likely to be missing from a crawl.

A page's candidates come from two types of adjacency list: its in-neighbors, and the out-neighbors of
each page it links to. For each type, the model estimates from the graph how often a sampled candidate is
already linked, beyond what the target's popularity explains. A pair's score is that rate divided by the
list length, maximized over the lists that contain it. Popularity breaks ties, and popular pages fill
any remaining positions with a score of 0.

The top candidates are computed exactly without enumerating all two-hop paths. A page with out-degree d
excludes at most d + 1 entries of any list, itself included, so only the first d + 1 + count entries
can qualify. Short lists score highest, so they are expanded first, in rounds, and a page is finished
once no longer list could displace any of its top candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import draws
from linkrank.functions.columns import double_literal, aliased_columns
from linkrank.learning.block_links import get_top_candidates
from linkrank.operators.graph import VALID_EDGE_CONDITION, degrees
from linkrank.parameters import check_count
from linkrank.plans import lanes
from linkrank.plans.layout import LinkGraph, is_large_graph
from linkrank.plans.ordering import top_per_group, with_prefix_sum
from linkrank.plans.skew import (
    select_hot_keys,
    lookup,
    lookup_endpoints,
    repeat_rows,
    salted_join,
)
from linkrank.plans.workspace import MaterializedFrame, Workspace

EDGE_KEYS = ["src", "dst"]
# Maximum list length expanded in the first round, and the growth factor for later rounds.
ROUND_GROWTH = 8


def suggest_links(edges: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` new targets of every page with out-links, as ``(src, position, dst, score)``."""
    check_count("count", count, 1)
    with Workspace(edges.sparkSession) as work:
        if (
            count <= lanes.MAX_PIVOT_COLUMNS
            and is_large_graph(edges)
            and edges.filter(f"NOT ({VALID_EDGE_CONDITION})").isEmpty()
        ):
            graph = LinkGraph(work, edges, weights={"weight": "1L"})
            if graph.suits_blocks:
                return work.result(_suggest_in_blocks(graph, count))
        pairs = work.save(edges.select(*EDGE_KEYS).distinct()).frame
        pages = work.save(degrees(pairs), sources="count_if(out_degree > 0)")
        links = work.save(lookup_endpoints(pairs, pages.frame)).frame
        entries = links.selectExpr("src AS via", "dst", "dst_in_degree AS popularity")
        adjacency_lists = work.save(
            _rank_by_popularity(work, entries, by=["via"])
        ).frame
        expandable_links = links.filter("src <> dst AND dst_out_degree > 0")

        rates = _estimate_link_rates(
            expandable_links, adjacency_lists, pairs, pages.metrics["sources"]
        )
        reciprocal_candidates = _get_in_neighbors(expandable_links).selectExpr(
            "*", f"{double_literal(rates['returned'])} / length AS score"
        )
        top_candidates = _expand_candidates(
            work,
            reciprocal_candidates,
            _get_first_hops(expandable_links),
            adjacency_lists,
            pairs,
            pages.frame,
            rates["second"],
            count,
        )
        suggestions = _merge_top_candidates(
            top_candidates,
            _get_popular_candidates(work, pages, top_candidates, count),
            pairs,
            count,
        )
        return work.result(suggestions.select("src", "position", "dst", "score"))


def mark_later_added(suggestions: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``later_added`` flag, true if the change feed has an add event for the suggested link."""
    added_links = (
        changes.filter("op = 'add'")
        .selectExpr(*EDGE_KEYS, "true AS later_added")
        .distinct()
    )
    flagged = suggestions.join(added_links, EDGE_KEYS, "left").fillna(
        {"later_added": False}
    )
    return flagged.select(*suggestions.columns, "later_added")


def _suggest_in_blocks(graph: LinkGraph, count: int) -> DataFrame:
    work = graph.work
    pages = graph.vertices.selectExpr("id", "fan_in AS popularity")
    ranked_pages = work.save(
        with_prefix_sum(pages, "place", [F.desc("popularity"), "id"], work=work)
    )
    top_candidates = work.save(
        get_top_candidates(graph, ranked_pages.opened_in(graph.session).frame, count)
    )
    targets = lookup(
        top_candidates.frame,
        ranked_pages.frame.selectExpr("place", "id AS dst"),
        ["place"],
        size=top_candidates.rows,
    )
    return targets.selectExpr("id AS src", "position", "dst", "score")


def _get_in_neighbors(links: DataFrame) -> DataFrame:
    """Pair each page (``src``) with its in-neighbors (``dst``) and its in-degree (``length``)."""
    return links.select(
        *aliased_columns(
            src="dst", dst="src", popularity="src_in_degree", length="dst_in_degree"
        )
    )


def _get_first_hops(links: DataFrame) -> DataFrame:
    """Pair each page with its out-neighbors (``via``) and each neighbor's out-degree (``length``)."""
    return links.select(
        "src",
        *aliased_columns(
            via="dst", own_links="src_out_degree", length="dst_out_degree"
        ),
    )


def _expand_candidates(
    work: Workspace,
    top_candidates: DataFrame,
    steps: DataFrame,
    lists: DataFrame,
    pairs: DataFrame,
    pages: DataFrame,
    rate: float,
    count: int,
) -> DataFrame:
    """Merge the two-hop candidates reached via ``steps`` into ``top_candidates``, keeping ``count`` per page."""
    hot_keys = select_hot_keys(
        pages.withColumnRenamed("id", "via"), ["via"], "in_degree"
    )
    max_length = ROUND_GROWTH
    while True:
        exploded_hops = repeat_rows(
            steps.filter(f"length <= {max_length}"),
            f"least(length, own_links + {1 + count})",
            "place",
        )
        new_candidates = salted_join(
            exploded_hops, lists, ["via", "place"], hot_keys
        ).selectExpr("*", f"{double_literal(rate)} / length AS score")
        top_candidates = work.save(
            _merge_top_candidates(top_candidates, new_candidates, pairs, count)
        ).frame
        score_cutoffs = top_candidates.filter(f"position = {count}").selectExpr(
            "src", "score AS bar"
        )
        remaining_hops = lookup(
            steps.filter(f"length > {max_length}"), score_cutoffs, ["src"], "left"
        )
        eligible_hops = remaining_hops.filter(
            f"bar IS NULL OR bar <= {double_literal(rate)} / length"
        )
        pending = work.save(eligible_hops.drop("bar"), next="min(length)")
        if not pending.rows:
            return top_candidates
        steps = pending.frame
        max_length = pending.metrics["next"] * ROUND_GROWTH


def _estimate_link_rates(
    links: DataFrame, lists: DataFrame, pairs: DataFrame, sources: int
) -> dict[str, float]:
    """Estimate each candidate type's excess link rate from one example per link, weighting pages equally."""
    reciprocal_examples = _get_in_neighbors(links).selectExpr(
        "'returned' AS kind", *EDGE_KEYS, "popularity", "1 / length AS weight"
    )
    samples = _get_first_hops(links).selectExpr(
        "*", f"{draws.choice('length', 'src', 'via')} AS place"
    )
    two_hop_examples = lookup(samples, lists, ["via", "place"]).filter("src <> dst")
    examples = reciprocal_examples.union(
        two_hop_examples.selectExpr(
            "'second'", *EDGE_KEYS, "popularity", "1 / own_links"
        )
    )
    aggregated = examples.groupBy(*EDGE_KEYS, "kind", "popularity").agg(
        *aliased_columns(weight="sum(weight)")
    )
    outcomes = aggregated.join(pairs.selectExpr("*", "1 AS linked"), EDGE_KEYS, "left")
    excess_rate_expr = (
        f"sum(weight * (coalesce(linked, 0) - popularity / {sources})) / sum(weight)"
    )
    rate_rows = (
        outcomes.groupBy("kind")
        .agg(*aliased_columns(rate=f"greatest(float({excess_rate_expr}), 0)"))
        .collect()
    )
    return {"returned": 0.0, "second": 0.0} | dict(rate_rows)


def _get_popular_candidates(
    work: Workspace, pages: MaterializedFrame, top_candidates: DataFrame, count: int
) -> DataFrame:
    """Return the most popular pages as fallbacks for sources with fewer than ``count`` positive-score targets."""
    ranked_pages = _rank_by_popularity(
        work, pages.frame.selectExpr("id AS dst", "in_degree AS popularity"), by=[]
    )
    sources = pages.frame.filter("out_degree > 0").selectExpr("id AS src", "out_degree")
    incomplete_sources = sources.join(
        top_candidates.filter(f"position = {count} AND score > 0"), "src", "left_anti"
    )
    exploded_sources = repeat_rows(
        incomplete_sources, f"least({pages.rows}, out_degree + {1 + count})", "place"
    )
    return lookup(exploded_sources, ranked_pages, ["place"]).selectExpr(
        "*", "0D AS score"
    )


def _rank_by_popularity(
    work: Workspace, entries: DataFrame, by: list[str]
) -> DataFrame:
    return with_prefix_sum(
        entries, "place", [F.desc("popularity"), "dst"], by=by, work=work
    )


def _merge_top_candidates(
    first: DataFrame, second: DataFrame, existing_links: DataFrame, count: int
) -> DataFrame:
    """Merge two candidate sets and keep the top ``count`` per page, excluding self-loops and existing links."""
    columns = [*EDGE_KEYS, "popularity", "score"]
    candidates = (
        first.select(*columns).union(second.select(*columns)).filter("src <> dst")
    )
    scores = candidates.groupBy(*EDGE_KEYS).agg(
        *aliased_columns(popularity="max(popularity)", score="max(score)")
    )
    order = [F.desc("score"), F.desc("popularity"), "dst"]
    return top_per_group(
        scores.join(existing_links, EDGE_KEYS, "left_anti"), ["src"], order, count
    )

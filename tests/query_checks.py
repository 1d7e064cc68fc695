"""Brute-force result checks for queries that have no reference SQL statement."""

from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property
from itertools import pairwise

import duckdb
import numpy as np
from pytest import approx

from linkrank.queries import sql
from linkrank.sources.archive import SCHEMAS
from tests import brute_force


class DuckDBArchive:
    """Expose an archive's Parquet tables as DuckDB views."""

    def __init__(self, archive_dir: str):
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{archive_dir}/{name}.parquet").create_view(
                name
            )

    def arrow(self, statement: str):
        return self._database.sql(statement).to_arrow_table()

    def rows(self, statement: str) -> list[tuple]:
        return self._database.sql(statement).fetchall()

    @cached_property
    def edges(self):
        return self.rows(f"WITH {sql.EDGES} SELECT src, dst FROM edges")

    @cached_property
    def changed_edges(self):
        return self.rows(
            f"WITH {sql.EDGES}, {sql.CHANGED_EDGES} SELECT src, dst FROM changed_edges"
        )

    @cached_property
    def endpoints(self):
        return brute_force.endpoints(self.edges)

    @cached_property
    def listed(self):
        return [id for (id,) in self.rows("SELECT id FROM web_nodes")]

    @cached_property
    def topics(self) -> dict[str, Counter]:
        weights = defaultdict(Counter)
        for topic, id, weight in self.rows(
            "FROM topic_pages WHERE topic NOTNULL AND weight > 0 AND isfinite(weight)"
        ):
            if id in self.endpoints:
                weights[topic][id] += weight
        return weights


def assert_same_table(actual, expected) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == [
            approx(v, rel=1e-8, abs=1e-9, nan_ok=True) if isinstance(v, float) else v
            for v in expected_row
        ]


def _sorted_rows(table) -> list[list]:
    rows = [
        [v.timestamp().hex() if isinstance(v, datetime) else v for v in row.values()]
        for row in table.to_pylist()
    ]
    return sorted(
        rows, key=lambda row: _sort_key(row, exact=True) + _sort_key(row, exact=False)
    )


def _sort_key(row, exact: bool) -> list[str]:
    return [
        repr(v) if exact else f"{v + 0:.6g}"
        for v in row
        if isinstance(v, float) != exact
    ]


def _values_by_key(result, value_col: str, key_col: str = "id") -> dict:
    values = {row[key_col]: row[value_col] for row in result}
    assert len(values) == len(result), "keys are repeated"
    return values


def _sorted_tuples(result) -> list[tuple]:
    return sorted(tuple(row.values()) for row in result)


def _assert_visit_shares(result) -> None:
    total = sum(row["visits"] for row in result)
    assert _values_by_key(result, "value") == approx(
        {row["id"]: row["visits"] / total for row in result}
    )


def _assert_walk_visits(visits: dict, walks: int, edges, extra_vertices=()) -> None:
    expected = brute_force.expected_visits(edges, extra=extra_vertices)
    assert visits.keys() == expected.keys()
    assert all(visits[id] == walks for id in visits.keys() - {dst for _, dst in edges})
    brute_force.assert_near_expected(
        visits, {id: walks * mean for id, mean in expected.items()}
    )


def read_labeled_edges(result, tables):
    expected = tables.rows(f"WITH {sql.LABEL_EDGES} SELECT src, dst FROM edges")
    assert sorted((row["src_label"], row["dst_label"]) for row in result) == sorted(
        expected
    )
    label_id_pairs = {
        (row[f"{endpoint}_label"], row[endpoint])
        for row in result
        for endpoint in ("src", "dst")
    }
    assert (
        len(label_id_pairs)
        == len({label for label, _ in label_id_pairs})
        == len({id for _, id in label_id_pairs} - {None})
    )


def label_dictionary_upsert(result, tables):
    expected = tables.rows(
        f"WITH {sql.LABEL_EDGES} SELECT label, min(file_name), max(file_name), count(*)"
        " FROM (SELECT file_name, unnest([src, dst]) AS label FROM edges) GROUP BY label"
    )
    assert [(label, *rest) for label, _, *rest in _sorted_tuples(result)] == sorted(
        expected
    )
    assert sorted(row["id"] for row in result) == list(range(len(expected)))


def weak_components(result, tables):
    assert _sorted_tuples(result) == brute_force.weak_components(
        tables.edges, tables.listed
    )


def strong_components(result, tables):
    assert _sorted_tuples(result) == brute_force.strong_components(tables.edges)


def dangling_peel(result, tables):
    assert _values_by_key(result, "removed_in") == brute_force.peel_dangling_vertices(
        tables.edges
    )


def topic_hop_distance(result, tables):
    successors = brute_force.successors(tables.edges)
    assert _sorted_tuples(result) == sorted(
        (topic, *vertex_distance)
        for topic, sources in tables.topics.items()
        for vertex_distance in brute_force.bfs_distances(sources, successors).items()
    )


def series_collapse_job(result, tables):
    edges = tables.rows("FROM archive_links WHERE src NOTNULL AND dst NOTNULL")
    assert [row[:4] for row in _sorted_tuples(result)] == brute_force.find_series(edges)
    if heads := _values_by_key(result, "head"):
        contracted_edges = [
            (heads[src], heads[dst]) for src, dst in edges if heads[src] != heads[dst]
        ]
        ranks = brute_force.pagerank(contracted_edges, extra=heads.values())
        assert _values_by_key(result, "value") == approx(
            {id: ranks[head] for id, head in heads.items()}
        )


def bow_tie_job(result, tables):
    def find_reachable(sources, edges) -> set:
        return set(brute_force.bfs_distances(sources, brute_force.successors(edges)))

    forward_edges = tables.edges
    reversed_edges = brute_force.reverse_edges(tables.edges)
    core_roots = [
        root
        for _, root in sorted(
            (-size, root)
            for _, root, size in brute_force.strong_components(forward_edges)
        )[:1]
    ]
    descendants = find_reachable(core_roots, forward_edges)
    ancestors = find_reachable(core_roots, reversed_edges)
    regions = {
        "core": ancestors & descendants,
        "in": ancestors,
        "out": descendants,
        "tube": find_reachable(ancestors - descendants, forward_edges)
        & find_reachable(descendants - ancestors, reversed_edges),
        "tendril": find_reachable(core_roots, forward_edges + reversed_edges),
        "apart": tables.endpoints,
    }
    assert _values_by_key(result, "region") == {
        id: next(r for r in regions if id in regions[r]) for id in tables.endpoints
    }


def graph_partition_job(result, tables):
    shards = _values_by_key(result, "shard")
    out_degrees = Counter(src for src, _ in tables.edges)
    cut_edge_counts = Counter(
        src for src, dst in tables.edges if shards[src] != shards[dst]
    )
    assert _sorted_tuples(result) == [
        (id, shards[id], out_degrees[id], cut_edge_counts[id])
        for id in tables.endpoints
    ]
    assert set(shards.values()) <= set(range(8))
    for load in Counter(shards[src] for src, _ in tables.edges).values():
        assert load <= 1.1 * len(tables.edges) / 8 + max(out_degrees.values())
    assert len(tables.edges) < 5000 or cut_edge_counts.total() <= 0.45 * len(
        tables.edges
    )


def rank_sinks(result, tables):
    component = {
        id: root for id, root, _ in brute_force.strong_components(tables.edges)
    }
    component_edges = [(component[src], component[dst]) for src, dst in tables.edges]
    sinks = {a for a, b in component_edges if a == b} - {
        a for a, b in component_edges if a != b
    }
    ranks = brute_force.pagerank(tables.edges) if sinks else {}
    assert _values_by_key(result, "vertices", "sink") == Counter(
        root for root in component.values() if root in sinks
    )
    for row in result:
        assert row["entering_edges"] == sum(
            a != b == row["sink"] for a, b in component_edges
        )
        assert row["rank_total"] == approx(
            sum(rank for id, rank in ranks.items() if component[id] == row["sink"])
        )


def incremental_pagerank(result, tables):
    assert _values_by_key(result, "value") == approx(
        brute_force.exact_ranks(tables.changed_edges), rel=0.01
    )


def stream_rank_refresh(result, tables):
    assert _values_by_key(result, "value") == approx(
        brute_force.exact_ranks(tables.edges), rel=0.01
    )


def sampled_edge_rank(result, tables):
    sampled_ranks = _values_by_key(result, "value")
    assert sampled_ranks.keys() <= set(tables.endpoints) and bool(
        sampled_ranks
    ) == bool(tables.edges)
    assert sum(sampled_ranks.values()) == approx(len(sampled_ranks))
    if sampled_ranks:
        ranks = brute_force.pagerank(tables.edges)
        assert min(sampled_ranks.values()) > 0
        assert (
            max(ranks, key=ranks.get)
            in sorted(sampled_ranks, key=sampled_ranks.get)[-5:]
        )


def random_walk_step(result, tables):
    walkers = Counter(
        dict(
            tables.rows(
                "SELECT id, sum(walkers) FROM walker_counts WHERE walkers > 0 GROUP BY id"
            )
        )
    )
    out_degrees = Counter(src for src, _ in tables.edges)
    expected = Counter()
    for src, dst in tables.edges:
        expected[dst] += 0.85 * walkers[src] / out_degrees[src]
    arrivals = _values_by_key(result, "arrivals")
    assert all(count > 0 and expected[id] > 0 for id, count in arrivals.items())
    assert all(
        abs(arrivals.get(id, 0) - mean) <= 5 * mean**0.5 + 5
        for id, mean in expected.items()
    )
    assert abs(sum(arrivals.values()) - expected.total()) <= 3 * expected.total() ** 0.5


def monte_carlo_rank_job(result, tables):
    edges = tables.rows(f"WITH {sql.SPACE_EDGES} FROM edges")
    _assert_walk_visits(
        {id: visits + 9 for id, visits in _values_by_key(result, "visits").items()},
        10,
        edges,
    )
    _assert_visit_shares(result)


def monte_carlo_pagerank(result, tables):
    _assert_walk_visits(
        _values_by_key(result, "visits"), 10, tables.edges, tables.listed
    )
    _assert_visit_shares(result)


def incremental_walks(result, tables):
    _assert_walk_visits(_values_by_key(result, "visits"), 10, tables.changed_edges)


def random_walk_paths(result, tables):
    edges = set(tables.edges)
    for row in result:
        assert (row["path"][0], len(row["path"])) == (row["id"], row["hops"] + 1)
        assert set(pairwise(row["path"])) <= edges
    _assert_walk_visits(
        brute_force.count_path_visits(_values_by_key(result, "path").values()),
        1,
        tables.edges,
    )


def _assert_walk_errors(result, tables, walks: int, steps: int) -> None:
    assert len(result) == (4 if tables.edges else 0)
    if result:
        errors = _values_by_key(result, "value", "metric")
        norms = _values_by_key(result, "baseline_norm", "metric")
        baseline = np.array(
            list(brute_force.pagerank(tables.edges, steps).values())
        ) / len(tables.endpoints)
        assert (
            0
            < errors["MC Infinity Error"]
            <= errors["MC Euclidean Error"]
            <= 3 / (walks * len(baseline)) ** 0.5
        )
        for metric, norm in [
            ("MC Infinity Error", baseline.max()),
            ("MC Euclidean Error", np.linalg.norm(baseline)),
        ]:
            assert (
                norms[metric] == norms[f"{metric} Relative to Matrix"] == approx(norm)
            )
            assert errors[f"{metric} Relative to Matrix"] == approx(
                errors[metric] / norm
            )


def monte_carlo_errors(result, tables):
    _assert_walk_errors(result, tables, walks=10, steps=10)


def monte_carlo_error_job(result, tables):
    _assert_walk_errors(result, tables, walks=50, steps=50)


def walk_count_sweep(result, tables):
    cases = [(walks, rule) for walks in (1, 10, 50) for rule in ("every", "once")]
    assert [row[:2] for row in _sorted_tuples(result)] == (
        cases if tables.edges else []
    )
    visits = np.array(list(brute_force.expected_visits(tables.edges).values()))
    for walks, rule, bias, error in _sorted_tuples(result):
        expected = (walks if rule == "every" else 1) + walks * (visits - 1)
        assert bias == approx(
            np.linalg.norm(expected / expected.sum() - visits / visits.sum()),
            rel=1e-6,
            abs=1e-9,
        )
        assert abs(error - bias) <= 5 / expected.sum() ** 0.5


def monte_carlo_topic_rank(result, tables):
    assert {row["topic"] for row in result} == tables.topics.keys()
    for topic, weights in tables.topics.items():
        start_counts = {
            id: len(tables.endpoints) * weight / weights.total()
            for id, weight in weights.items()
        }
        topic_rows = [row for row in result if row["topic"] == topic]
        brute_force.assert_near_expected(
            _values_by_key(topic_rows, "visits"),
            brute_force.expected_visits(tables.edges, start_counts),
        )
        _assert_visit_shares(topic_rows)


def approx_graph_growth(result, tables):
    dated_edges = tables.rows(
        f"WITH {sql.EDGES} SELECT make_timestamp(epoch_us(seen_at))::DATE, src, dst FROM edges WHERE seen_at NOTNULL"
    )
    assert sorted(row["day"] for row in result) == sorted(
        {day for day, _, _ in dated_edges}
    )
    for row in result:
        cumulative_edges = [
            (src, dst) for day, src, dst in dated_edges if day <= row["day"]
        ]
        assert row["edges"] == len(cumulative_edges)
        assert row["vertices"] == approx(
            len(brute_force.endpoints(cumulative_edges)), rel=0.03
        )
        assert row["distinct_edges"] == approx(len(set(cumulative_edges)), rel=0.03)


def approx_score_quantiles(result, tables):
    entries = dict(
        tables.rows(
            f"WITH {sql.VECTORS} SELECT vector_name, list(value) FROM vectors GROUP BY ALL"
        )
    )
    assert [row[:2] for row in _sorted_tuples(result)] == [
        (n, p) for n in sorted(entries) for p in (1, 25, 50, 75, 90, 99)
    ]
    for name, percentile, size, value in _sorted_tuples(result):
        ranks = [
            rank
            for rank, entry in enumerate(sorted(entries[name]), 1)
            if entry == value
        ]
        assert size == len(entries[name])
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks)
            <= size / 1000 + 1
        )


def approx_supporters(result, tables):
    estimates = _values_by_key(result, "supporters")
    predecessors = brute_force.successors(brute_force.reverse_edges(tables.edges))
    assert sorted(estimates) == tables.endpoints
    exact_counts = {
        id: sum(
            1 <= hops <= 3
            for hops in brute_force.bfs_distances([id], predecessors).values()
        )
        for id in estimates
    }
    assert all(
        (estimates[id] == 0) == (count == 0) for id, count in exact_counts.items()
    )
    assert sum(
        abs(estimates[id] - count) <= count / 5 for id, count in exact_counts.items()
    ) >= 0.97 * len(exact_counts)


def _assert_one_row_per_endpoint(result, tables) -> None:
    assert _values_by_key(result, "held_out") == {
        id: id % 5 == 0 for id in tables.endpoints
    }


def spam_classifier(result, tables):
    _assert_one_row_per_endpoint(result, tables)
    assert all(0 <= row["score"] <= 1 for row in result)


def traffic_model(result, tables):
    _assert_one_row_per_endpoint(result, tables)
    assert all(np.isfinite(row["log_visits"]) for row in result)


def topic_classifier(result, tables):
    _assert_one_row_per_endpoint(result, tables)
    training_topics = tables.rows(
        "SELECT arg_max(topic, review_id) FROM page_reviews WHERE id % 5 <> 0 GROUP BY id"
    )
    assert {(row["topic"],) for row in result} <= set(training_topics) - {(None,)}


def link_prediction(result, tables):
    successors = brute_force.successors(tables.edges)
    predictions = defaultdict(list)
    added_edges = set(tables.rows("SELECT src, dst FROM link_changes WHERE op = 'add'"))
    for src, position, dst, score, later_added in _sorted_tuples(result):
        predictions[src].append((dst, score))
        assert position == len(predictions[src])
        assert later_added == ((src, dst) in added_edges)
    assert predictions.keys() <= successors.keys()
    for src, targets in successors.items():
        candidates, scores = set(tables.endpoints) - targets - {src}, dict(
            predictions[src]
        )
        assert scores.keys() <= candidates and len(scores) == len(
            predictions[src]
        ) == min(5, len(candidates))
        assert all(
            1 >= higher >= lower >= 0 for higher, lower in pairwise(scores.values())
        )


def walk_embeddings(result, tables):
    embeddings = _values_by_key(result, "embedding")
    assert sorted(embeddings) == tables.endpoints
    assert all(
        len(embedding) == 32 and np.linalg.norm(embedding) == approx(1)
        for embedding in embeddings.values()
    )
    embedding_matrix = np.array(list(embeddings.values()))
    similarity_percent_ranks = [
        np.mean(embedding_matrix @ embeddings[a] < np.dot(embeddings[a], embeddings[b]))
        for a, b in set(tables.edges)
        if a != b
    ]
    assert sum(similarity_percent_ranks) >= 0.75 * len(similarity_percent_ranks)

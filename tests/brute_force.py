"""Brute-force reference implementations of the graph algorithms, on lists of ``(src, dst)`` pairs."""

from collections import Counter, defaultdict

import numpy as np


def endpoints(edges, extra=()) -> list:
    return sorted({vertex for edge in edges for vertex in edge} | set(extra))


def transition_matrix(edges, ids) -> np.ndarray:
    index = {vertex: i for i, vertex in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        matrix[index[src], index[dst]] += 1
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def pagerank(edges, steps=10, damping=0.85, extra=()) -> dict:
    ids = endpoints(edges, extra)
    matrix = transition_matrix(edges, ids)
    matrix[matrix.sum(axis=1) == 0] = 1 / len(ids)
    google_matrix = damping * matrix + (1 - damping) / len(ids)
    return dict(
        zip(ids, np.ones(len(ids)) @ np.linalg.matrix_power(google_matrix, steps))
    )


def expected_visits(edges, starts: dict | None = None, extra=(), damping=0.85) -> dict:
    """Return expected visits, including the start, for random walks from ``starts`` (default: one per vertex)."""
    ids = endpoints(edges, extra)
    start_counts = [1 if starts is None else starts.get(vertex, 0) for vertex in ids]
    return dict(
        zip(
            ids,
            np.linalg.solve(
                np.eye(len(ids)) - damping * transition_matrix(edges, ids).T,
                start_counts,
            ),
        )
    )


def exact_ranks(edges, damping=0.85) -> dict:
    visits = expected_visits(edges, damping=damping)
    return {
        vertex: count * len(visits) / sum(visits.values())
        for vertex, count in visits.items()
    }


def successors(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def reverse_edges(edges) -> list:
    return [(dst, src) for src, dst in edges]


def bfs_distances(sources, adjacency) -> dict:
    distances, frontier, hops = {}, set(sources), 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            target
            for vertex in frontier
            for target in adjacency[vertex]
            if target not in distances
        }
        hops += 1
    return distances


def strong_components(edges, extra=()) -> list[tuple]:
    forward = successors(edges)
    backward = successors(reverse_edges(edges))
    assignments = {}
    for vertex in endpoints(edges, extra):
        if vertex not in assignments:
            members = (
                bfs_distances([vertex], forward).keys()
                & bfs_distances([vertex], backward).keys()
            )
            assignments |= {
                member: (member, min(members), len(members)) for member in members
            }
    return sorted(assignments.values())


def weak_components(edges, extra=()) -> list[tuple]:
    return strong_components(edges + reverse_edges(edges), extra)


def peel_dangling_vertices(edges) -> dict:
    adjacency, remaining = successors(edges), set(endpoints(edges))
    removal_iterations = dict.fromkeys(remaining)
    iteration = 0
    while dangling := {
        vertex for vertex in remaining if not adjacency[vertex] & remaining
    }:
        iteration += 1
        removal_iterations |= dict.fromkeys(dangling, iteration)
        remaining -= dangling
    return removal_iterations


def find_series(edges) -> list[tuple]:
    """Return ``(vertex, head, position, length)`` locating each vertex in its linear path."""
    links = [(src, dst) for src, dst in edges if src != dst]
    out_neighbors = successors(links)
    in_neighbors = successors(reverse_edges(links))
    next_vertex = {
        src: dst
        for src, dst in links
        if len(out_neighbors[src]) == len(in_neighbors[dst]) == 1
    }
    non_heads = set(next_vertex.values())
    assignments = {}
    for head in sorted(endpoints(edges), key=non_heads.__contains__):
        if head not in assignments:
            path = [head]
            while next_vertex.get(path[-1], head) != head:
                path.append(next_vertex[path[-1]])
            assignments |= {
                vertex: (vertex, head, position, len(path))
                for position, vertex in enumerate(path)
            }
    return sorted(assignments.values())


def assert_near_expected(visits: dict, expected: dict) -> None:
    """Assert that visit counts are within sampling error of their expected values, allowing for cyclic walks."""
    assert {vertex for vertex in visits if expected[vertex] < 1e-12} == set()
    residuals = {
        vertex: visits.get(vertex, 0) - mean for vertex, mean in expected.items()
    }
    assert all(
        abs(residual) <= 15 * abs(expected[vertex]) ** 0.5 + 30
        for vertex, residual in residuals.items()
    )
    assert abs(sum(residuals.values())) <= 15 * sum(expected.values()) ** 0.5
    assert (
        sum(
            residual**2 / max(expected[vertex], 1)
            for vertex, residual in residuals.items()
        )
        <= 4 * len(residuals) + 100
    )


def count_path_visits(paths) -> Counter:
    return Counter(vertex for path in paths for vertex in path)

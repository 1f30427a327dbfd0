"""Brute-force reference implementations for logic that can't be expressed in SQL."""

import numpy as np
import pytest

from tests.support import group_by_key, collect_records, run_reference_sql


def pagerank_scores(edges, damping):
    """Return ``(node, degree, score)`` for undirected ``edges`` by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in edges.items():
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights += weights.T
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return list(zip(nodes, (weights > 0).sum(axis=0).tolist(), scores.tolist()))


def returns_by_market(data_dir, min_returns):
    """Return daily returns as ``{market: {day: return}}``, ordered by day."""
    rows = sorted(collect_records(run_reference_sql(data_dir, "daily_returns")))
    return {
        market: {row.day: row.value for row in series}
        for market, series in group_by_key(rows, lambda row: row.market_id).items()
        if len(series) >= min_returns
    }


def build_returns_matrix(returns):
    days = sorted({day for series in returns.values() for day in series})
    return np.array(
        [[series.get(day, 0.0) for day in days] for series in returns.values()]
    )


def neighbour_recall(ids, vectors, rows, k):
    """Validate ``(id, rank, neighbour, similarity)`` rows and return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity_matrix = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity_matrix, -np.inf)
    k = min(k, len(ids) - 1)
    index_by_id = {id_: index for index, id_ in enumerate(ids)}
    hits = 0
    for id_, matches in group_by_key(sorted(rows), lambda row: row[0]).items():
        _, ranks, neighbours, similarities = map(list, zip(*matches))
        exact_similarities = similarity_matrix[index_by_id[id_]]
        assert ranks == list(range(1, len(set(neighbours)) + 1)) and len(ranks) <= k
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            exact_similarities[[index_by_id[n] for n in neighbours]], abs=1e-12
        )
        hits += sum(
            value >= np.sort(exact_similarities)[-k] - 1e-9 for value in similarities
        )
    return hits / (len(ids) * k)

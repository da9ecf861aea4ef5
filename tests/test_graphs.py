"""Test graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from sproutline.operators import graphs
from sproutline.plans.repositories import repository_communities
from tests.compare import sort_rows, rows, run_sql
from tests.factory import make_df


@pytest.fixture(params=["plain", "salted"])
def joins(request, monkeypatch):
    """Run a test with plain joins, then with a hot key threshold low enough to trigger salting."""
    if request.param == "salted":
        monkeypatch.setattr(
            graphs, "join_lookup", partial(graphs.join_lookup, hot_key_rows=100)
        )


def compute_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            members.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        components.append(sorted(members))
    return sorted(components)


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark, joins):
    chain = random.Random(0).sample(range(1000, 9000), 300)
    parents = dict(zip(chain[1:], chain)) | {node: chain[0] for node in range(100, 400)}
    parents |= {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 7, 7: 6}

    def find_root(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = graphs.find_roots(
        make_df(spark, parents.items(), "node bigint, parent bigint")
    )
    assert rows(roots_df) == sort_rows(
        (node, parent, *find_root(node)) for node, parent in parents.items()
    )


def test_connected_components_of_paths_stars_and_random_edges(spark, joins):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(-1, n) for n in range(1000, 1300)]
    edges += [tuple(rng.sample(range(5000, 5600), 2)) for _ in range(330)] + [
        (2**63 - 1, -(2**63))
    ]
    labels_df = graphs.connected_components(
        make_df(spark, edges + edges[:9], "a bigint, b bigint")
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(labels_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == compute_components(edges)


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_communities_match_components_of_actor_repo_graph(spark, datasets, dataset):
    _, edges = run_sql(
        datasets[dataset],
        """SELECT actor.id, repo.id FROM archive_events
           WHERE type = 'PushEvent' AND actor.id IS NOT NULL AND repo.id IS NOT NULL""",
    )
    expected = []
    for members in compute_components((("actor", a), ("repo", r)) for a, r in edges):
        repos = [node_id for node_type, node_id in members if node_type == "repo"]
        sizes = Counter(node_type for node_type, _ in members)
        expected += [
            (repo, min(repos), sizes["repo"], sizes["actor"]) for repo in repos
        ]
    assert rows(repository_communities(spark, datasets[dataset])) == sorted(expected)

"""Brute-force, single-machine reference implementations of the network jobs."""

from collections import defaultdict

import pyarrow as pa

from reelforge.definitions import build_sql_definition
from tests.support import make_arrow_table, connect_duckdb


def build_adjacency(edges):
    """Build the adjacency sets of a bipartite graph with ``("person", key)`` and ``("title", key)`` nodes."""
    adjacency = defaultdict(set)
    for person, title in edges:
        adjacency["person", person].add(("title", title))
        adjacency["title", title].add(("person", person))
    return adjacency


def shortest_distances(adjacency, sources):
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_connected_components(adjacency, people):
    visited = set()
    for root in sorted(people):
        if root not in visited:
            nodes = shortest_distances(adjacency, [("person", root)])
            members = [key for node_type, key in nodes if node_type == "person"]
            visited.update(members)
            yield from (
                (member, root, len(members), len(nodes) - len(members))
                for member in members
            )


def compute_page_ranks(adjacency):
    ranks = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(10):
        contributions = {
            node: sum(ranks[src] / len(adjacency[src]) for src in adjacency[node])
            for node in adjacency
        }
        ranks = {
            node: 0.15 / len(adjacency) + 0.85 * contributions[node]
            for node in adjacency
        }
    titles = [node for node in adjacency if node[0] == "title"]
    return pa.table(
        {
            "tconst": [key for _, key in titles],
            "score": [ranks[node] for node in titles],
            "n_people": [len(adjacency[node]) for node in titles],
        }
    )


def build_network_tables(data_dir):
    db = connect_duckdb(data_dir)
    adjacency = build_adjacency(db.sql(build_sql_definition("known_for")).fetchall())
    people = {key for (key,) in db.sql("SELECT nconst FROM name_basics").fetchall()}
    name_matches = db.sql(
        "SELECT nconst FROM name_basics JOIN wanted USING (primary_name)"
    ).fetchall()
    seeds = {("person", key) for (key,) in name_matches}
    seeds.update(
        *(
            adjacency["title", key]
            for (key,) in db.sql("SELECT tconst FROM wanted").fetchall()
        )
    )
    hops = [
        (key, dist // 2)
        for (node_type, key), dist in shortest_distances(adjacency, seeds).items()
        if node_type == "person"
    ]
    return {
        "expand_cohort_hops": make_arrow_table(hops, "nconst string, hops int"),
        "catalogue_components": make_arrow_table(
            find_connected_components(adjacency, people),
            "nconst string, component_id string, n_people bigint, n_titles bigint",
        ),
        "title_centrality": compute_page_ranks(
            build_adjacency(
                db.sql("SELECT nconst, tconst FROM title_principals").fetchall()
            )
        ),
    }

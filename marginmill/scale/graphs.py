"""Algorithms on an undirected graph, given as an edge list with the columns ``node`` and ``neighbour``.

Traversing one edge at a time would cost a Spark job per edge of the longest chain. Both algorithms here contract
chains geometrically instead. Neighbours are only ever aggregated, never collected or paired, so nodes of any
degree are supported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import stage, workspace

_PASSES_ORDERED_BY_NAME = 3
_PASSES_PER_PRUNE = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge once in each direction, dropping self-loops."""
    both_directions = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    return edges.filter("node != neighbour").selectExpr(both_directions).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return one row per non-isolated ``node`` with its ``component``, labelled by the smallest member.

    Each pass merges every node into the lowest-ranked member of its neighbourhood and drops the resulting
    self-loops. The first passes rank nodes by name, which collapses stars immediately. Later ones rank them by a
    hash (randomised contraction; Boegeholz, Brand and Todor, 2020), which shrinks any graph by a constant factor,
    so the number of passes is logarithmic and each is cheaper than the last.
    """
    with workspace(input_edges.sparkSession) as persist_result:
        edges = stage(symmetrize_edges(input_edges))
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            rank = (
                "0"
                if len(mappings) < _PASSES_ORDERED_BY_NAME
                else f"xxhash64({len(mappings)}, {{}})"
            )
            src_key, dst_key = (
                f"struct({rank.format(column)}, {column} AS name)"
                for column in ("node", "neighbour")
            )
            mapping = stage(
                edges.groupBy("node").agg(
                    F.expr(f"min(least({src_key}, {dst_key})).name AS component")
                )
            )
            mappings.append(mapping)
            # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
            relabelled = edges
            for _ in range(2):
                relabelled = lookup_join(
                    relabelled, mapping, ["node"], profile=edges
                ).selectExpr("neighbour AS node", "component AS neighbour")
            edges = stage(relabelled.filter("node != neighbour").distinct())

        components = mappings[-1]
        for mapping in reversed(mappings[:-1]):
            final_labels = components.selectExpr(
                "node AS component", "component AS final"
            )
            components = stage(_relabel_components(mapping, final_labels))
        if len(mappings) > _PASSES_ORDERED_BY_NAME:
            min_labels = stage(
                components.groupBy("component").agg(F.min("node").alias("final"))
            )
            components = _relabel_components(components, min_labels)
        return persist_result(components)


def _relabel_components(components: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(components, labels, ["component"]).selectExpr(
        "node", "coalesce(final, component) AS component"
    )


def nearest_sources(input_edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each non-isolated ``node``.

    Ties go to the smallest source. Both columns are null if no source is reachable.

    ``sources`` has the column ``node``. Distances propagate across whole chains at a time, so the number of passes
    depends on the branch nodes along a path and not on its length. Each pass writes only the paths it improved, and
    settled nodes are pruned from the search.
    """
    with workspace(input_edges.sparkSession) as persist_result:
        edges = stage(symmetrize_edges(input_edges))
        nodes = edges.select("node").distinct()
        frontier = stage(
            nodes.join(sources, "node", "left_semi").selectExpr(
                "node", "0L AS hops", "node AS source"
            )
        )
        chains = _contract_chains(edges, stops=frontier.select("node")).join(
            frontier, "node", "left_anti"
        )
        settled, tentative = [frontier], []
        while not frontier.isEmpty():
            frontier = stage(_relax_edges(chains, frontier, tentative))
            tentative.append(frontier)
            if len(tentative) > _PASSES_PER_PRUNE and (
                min_hops := frontier.agg(F.min("hops")).first()[0]
            ):
                # Later candidates are longer than the frontier's shortest path, so paths up to that length are final.
                paths = stage(_shortest_paths(reduce(DataFrame.union, tentative)))
                settled.append(paths.filter(F.col("hops") <= min_hops))
                tentative = [paths.filter(F.col("hops") > min_hops)]
                chains = stage(chains.join(settled[-1], "node", "left_anti"))
        return persist_result(
            nodes.join(
                _shortest_paths(reduce(DataFrame.union, settled + tentative)),
                "node",
                "left",
            )
        )


def _shortest_paths(paths: DataFrame) -> DataFrame:
    path = F.struct(*paths.drop("node").columns)
    return (
        paths.groupBy("node").agg(F.min(path).alias("route")).select("node", "route.*")
    )


def _relax_edges(
    chains: DataFrame, frontier: DataFrame, known_paths: list[DataFrame]
) -> DataFrame:
    """Return the paths through the frontier that improve on ``known_paths``."""
    reached = frontier.selectExpr("node AS far_end", "hops AS hops_beyond", "source")
    candidates = (
        lookup_join(chains, reached, ["far_end"])
        .filter("source IS NOT NULL")
        .selectExpr("node", "hops + hops_beyond AS hops", "source", "true AS is_new")
    )
    # False sorts first, so a candidate that only ties with the known path does not count as an improvement.
    existing = (paths.withColumn("is_new", F.lit(False)) for paths in known_paths)
    return (
        _shortest_paths(reduce(DataFrame.union, existing, candidates))
        .filter("is_new")
        .drop("is_new")
    )


def _contract_chains(edges: DataFrame, stops: DataFrame) -> DataFrame:
    """Extend each edge to the first branch, leaf or stop node, returning ``node``, ``far_end`` and ``hops``.

    Uses pointer jumping: a walk that ends at a node of degree two has only one next hop (``onward``), so it is
    concatenated with the walk that starts with that hop, doubling its length in each pass.
    """
    neighbourhoods = (
        edges.unionByName(
            stops.withColumn("is_stop", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(F.col("node").alias("neighbour_of"))
        .agg(
            F.expr("min(neighbour) AS one_side"),
            F.expr("max(neighbour) AS other_side"),
            F.expr("count(neighbour) = 2 AND count(is_stop) = 0 AS passes_on"),
        )
    )
    interior_nodes = neighbourhoods.filter("passes_on").selectExpr(
        "neighbour_of AS neighbour", "one_side", "other_side"
    )
    walks = stage(
        lookup_join(edges, interior_nodes, ["neighbour"]).selectExpr(
            "node",
            "neighbour",
            "neighbour AS far_end",
            "if(node = one_side, other_side, one_side) AS onward",
            "1L AS hops",
        )
    )
    finished = [walks.filter("onward IS NULL")]
    # If a pass finishes no walk, the remaining walks are on cycles with no stop node and would never terminate.
    while all(walks.selectExpr("count_if(onward IS NULL)", "count(onward)").first()):
        active = walks.filter("onward IS NOT NULL")
        continuations = reduce(DataFrame.unionByName, finished, active).selectExpr(
            "node AS far_end",
            "neighbour AS onward",
            "struct(far_end, onward, hops) AS rest",
        )
        walks = stage(
            active.join(continuations, ["far_end", "onward"]).selectExpr(
                "node",
                "neighbour",
                "rest.far_end",
                "rest.onward",
                "hops + rest.hops AS hops",
            )
        )
        finished.append(walks.filter("onward IS NULL"))
    return reduce(DataFrame.unionByName, finished).select("node", "far_end", "hops")

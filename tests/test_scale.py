"""Compare distributed algorithms with brute-force results on inputs with skewed keys and long chains."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginmill.scale.edit_distance import find_closest_matches
from marginmill.scale.graphs import connected_components, nearest_sources
from marginmill.scale.joins import lookup_join
from marginmill.scale.ordering import SLICE_COLUMN, with_running_totals
from tests.support.brute_force import edit_distance
from tests.support.rows import values
from tests.support.sessions import explain_plan


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 997 END AS key"
    return spark.range(0, num_rows, 1, 12).selectExpr("id", key_expr)


def largest_share(df, group_col) -> float:
    sizes = [size for _, size in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


class TestLookup:
    def test_broadcasts_small_table(self, spark):
        plan = explain_plan(
            lookup_join(
                make_skewed_df(spark, 100),
                spark.range(5).selectExpr("id AS key"),
                ["key"],
            )
        )
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    def test_matches_left_join_with_less_skew_above_broadcast_threshold(
        self, large_scale
    ):
        skewed_df = make_skewed_df(large_scale, 60_000)
        prices_df = large_scale.range(900).selectExpr("id AS key", "id * 2 AS price")
        joined_df = lookup_join(skewed_df, prices_df, ["key"])
        baseline_df = skewed_df.join(prices_df, "key", "left")
        assert values(joined_df) == values(baseline_df)
        assert (
            largest_share(
                joined_df.select("price", F.spark_partition_id().alias("task")), "task"
            )
            < 0.45
        )
        assert (
            largest_share(
                baseline_df.select("price", F.spark_partition_id().alias("task")),
                "task",
            )
            > 0.5
        )


class TestOrderedSums:
    @pytest.mark.parametrize("few_scopes", [True, False])
    def test_matches_window_functions_and_splits_skewed_partitions(
        self, large_scale, few_scopes
    ):
        skewed_df = make_skewed_df(large_scale, 5_000).selectExpr(
            "*", "id % 3 AS tied", "cast(id / 7 AS decimal(38,9)) AS amount"
        )
        order_by = [F.desc("tied"), "id"]
        window = Window.partitionBy("key")
        expected_df = skewed_df.select(
            "id",
            F.row_number().over(window.orderBy(*order_by)),
            F.sum("amount").over(window.orderBy(*order_by)),
            F.sum("amount").over(window),
        )
        totals_df = with_running_totals(
            skewed_df, ["key"], order_by, ["amount"], few_scopes
        )
        assert values(totals_df, "id row_pos running_amount total_amount") == values(
            expected_df
        )
        assert largest_share(totals_df, SLICE_COLUMN) < 0.3

    def test_ranks_globally_without_partition_keys(self, large_scale):
        ranked_df = with_running_totals(large_scale.range(100), [], [F.desc("id")])
        assert values(ranked_df, "id row_pos") == [(i, 100 - i) for i in range(100)]


class TestGraphs:
    @pytest.fixture(scope="class")
    @staticmethod
    def links():
        """Return edges for a long chain, a star, cycles with and without a tail, a self-loop and a random graph."""
        rng = random.Random(2)
        chain = [f"chain {i}" for i in rng.sample(range(600), 600)]
        return [
            *pairwise(chain),
            *(("hub", f"spoke {i}") for i in range(300)),
            *pairwise(["tail", "l0", "l1", "l2", "l3", "l0"]),
            *pairwise(["r0", "r1", "r2", "r3", "r4", "r0", "r0"]),
            *(
                (f"t{rng.randrange(80)}", f"t{rng.randrange(80, 160)}")
                for _ in range(110)
            ),
        ]

    @staticmethod
    def distances(edges, start: str) -> dict[str, int]:
        neighbours = defaultdict(set)
        for src, dst in edges:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
        hops, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for neighbour in neighbours[node] - hops.keys():
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
        return hops

    def test_connected_components_match_reachable_nodes(self, spark, links):
        nodes_by_component = defaultdict(list)
        for node, component in connected_components(
            spark.createDataFrame(links, ["node", "neighbour"])
        ).collect():
            nodes_by_component[component].append(node)
        assert sum(map(len, nodes_by_component.values())) == len(
            {node for edge in links for node in edge}
        )
        assert all(
            set(nodes) == self.distances(links, label).keys()
            for label, nodes in nodes_by_component.items()
        )
        assert all(label == min(nodes) for label, nodes in nodes_by_component.items())

    def test_pruning_settled_nodes_preserves_shortest_paths(self, spark):
        chain_edges = [
            (f"{side}{i}", f"{side}{i + 1}") for side in "ab" for i in range(8)
        ]
        edges = [
            *chain_edges,
            *((f"a{i}", f"b{i}") for i in range(9)),
            *pairwise(["a0", *"stuvwxyzST", "b7"]),
        ]
        nearest_df = nearest_sources(
            spark.createDataFrame(edges, ["node", "neighbour"]),
            spark.createDataFrame([("a0",)], ["node"]),
        )
        assert values(nearest_df, "node hops") == sorted(
            self.distances(edges, "a0").items()
        )

    def test_nearest_sources_match_bfs_from_each_source(self, spark, links):
        sources = [
            links[0][0],
            links[202][0],
            "spoke 7",
            "spoke 10",
            "l1",
            "l3",
            links[-1][0],
            links[-2][1],
        ]
        candidates = {node: [] for edge in links for node in edge}
        for source in sources:
            for node, hops in self.distances(links, source).items():
                candidates[node].append((hops, source))

        nearest_df = nearest_sources(
            spark.createDataFrame(links, ["node", "neighbour"]),
            spark.createDataFrame(
                [(source,) for source in [*sources, "unlinked"]], ["node"]
            ),
        )
        expected = [
            (node, *min(candidates[node], default=(None, None)))
            for node in sorted(candidates)
        ]
        assert values(nearest_df, "node hops source") == expected


class TestClosestMatches:
    @staticmethod
    def mutated(rng: random.Random, text: str, num_edits: int) -> str:
        for _ in range(num_edits):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "1", "\N{TRACTOR}"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    @pytest.mark.parametrize(
        ("max_edits", "crowd_size"), [(2, 64), (2, 2), (2, 0), (1, 2), (3, 10_000)]
    )
    def test_finds_best_match_regardless_of_block_size(
        self, spark, max_edits, crowd_size
    ):
        rng = random.Random(3)
        similar_texts = [
            f"ROADMASTER Haulage {rng.randrange(280, 300)}/2{rng.randrange(4)} ZR"
            for _ in range(40)
        ]
        short_texts = [
            "".join(rng.choices("a1\N{TRACTOR}", k=rng.randrange(8))) for _ in range(30)
        ]
        long_text = "".join(rng.choices("abc", k=900))
        candidates = list(enumerate([*similar_texts, *short_texts, long_text]))
        probes = [
            self.mutated(rng, text, rng.randrange(4))
            for text in [*similar_texts, *short_texts] * 3
        ]
        probes += [
            long_text[:200] + long_text[201:700] + "x" + long_text[700:],
            "xyz" + long_text,
        ]

        expected = set()
        for probe in probes:
            neg_distance, entry = max(
                (-edit_distance(probe, text, max_edits), entry)
                for entry, text in candidates
            )
            expected |= (
                {(probe, -neg_distance, entry)} if -neg_distance <= max_edits else set()
            )
        matches_df = find_closest_matches(
            spark.createDataFrame(
                [(probe,) for probe in [*probes, None]], "text string"
            ),
            spark.createDataFrame([*candidates, (99, None)], "entry int, text string"),
            max_edits,
            crowd_size,
        )
        assert values(matches_df) == sorted(expected)

    def test_rejects_zero_max_edits(self, spark):
        with pytest.raises(ValueError, match="max_edits"):
            find_closest_matches(spark.range(0), spark.range(0), 0)

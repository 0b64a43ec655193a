"""Test the generic operators against brute-force implementations, using random data with hot keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro.operators import joins, sequences
from lastro.operators.communities import communities
from lastro.operators.components import connected_components
from lastro.operators.frames import union_by_name
from lastro.operators.itemsets import Baskets
from lastro.operators.iteration import step
from lastro.operators.joins import semi_join, tiled_self_join
from lastro.operators.pagerank import symmetrize_edges, pagerank
from lastro.operators.ranks import compute_running_measures, compute_value_ranks
from lastro.operators.similarity import find_similar_texts
from tests.shop import at, columns, collect_records


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def table(spark, names: str, rows):
    return columns(spark, **dict(zip(names.split(), map(list, zip(*rows)))))


@pytest.mark.parametrize("crowded", [True, False, "key = 'hot'"])
def test_sequence_measures_match_brute_force(spark, chance, crowded):
    positions = sorted(chance.sample(range(900), 200))
    rows = [
        (
            chance.choice(["hot", "hot", "a", None]),
            pos,
            chance.choice([None, None, 1, 5]),
        )
        for pos in positions
    ]
    skew_hint = F.expr(crowded) if isinstance(crowded, str) else crowded
    scanned = sequences.Sequence(
        ["key"], ["place"], F.floor(F.col("place") / 10), skew_hint
    ).scan(
        table(spark, "key place value", rows),
        before=sequences.previous("value"),
        after=sequences.following("value"),
        total=sequences.total_before("value"),
        known=sequences.last_known("value"),
    )

    def get_expected(key, pos, value) -> tuple:
        preceding = [v for k, p, v in rows if k == key and p < pos]
        following = [v for k, p, v in rows if k == key and p > pos]
        non_null = [v for v in preceding if v is not None]
        return (
            key,
            pos,
            value,
            [None, *preceding][-1],
            [*following, None][0],
            sum(non_null),
            [None, *non_null][-1],
        )

    assert Counter(tuple(row.values()) for row in collect_records(scanned)) == Counter(
        get_expected(*row) for row in rows
    )


def test_chained_scans_handle_input_already_partitioned_by_key(spark):
    df = table(spark, "key place", [(pos % 3, pos) for pos in range(90)])
    sequence = sequences.Sequence(
        ["key"], ["place"], F.floor(F.col("place") / 10), F.expr("key = 0")
    )
    lagged = sequence.scan(
        df.filter("key IS NOT NULL").repartition("key"),
        before=sequences.previous("place"),
    )
    scanned = collect_records(
        sequence.scan(
            lagged, number=sequences.total_before(F.col("place") - F.col("before"))
        )
    )
    assert sorted((row["place"], row["number"]) for row in scanned) == [
        (n, max(n // 3 - 1, 0) * 3) for n in range(90)
    ]


def test_detects_only_hot_keys_above_threshold(spark, setting):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 'hot', string(id)) AS key")
    setting(sequences.HOT_KEY_ROWS_SETTING, 500)
    assert collect_records(
        df.filter(sequences.detect_hot_keys(df, "key")).distinct()
    ) == [{"key": "hot"}]
    setting(sequences.HOT_KEY_ROWS_SETTING, 1500)
    assert sequences.detect_hot_keys(df, "key") is False


def test_value_ranks_count_smaller_and_equal_values(spark, chance):
    rows = [
        (chance.choice("aab"), chance.choice([0.0, -2.5, 1e300, chance.uniform(-9, 9)]))
        for _ in range(300)
    ]
    groups = {
        key: sorted(value for row_key, value in rows if row_key == key) for key in "ab"
    }
    expected = {
        (key, n, groups[key].count(n), groups[key].index(n), len(groups[key]))
        for key, n in rows
    }
    ranks = compute_value_ranks(table(spark, "key value", rows), ["key"], "value")
    assert {
        tuple(row.values())
        for row in collect_records(
            ranks.select("key", "value", "equal", "below", "size")
        )
    } == expected


def test_row_numbers_are_consecutive_across_range_partitions(spark, setting, chance):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(chance.choice([0, 0, 1, 2]), index) for index in range(400)]
    numbered = compute_running_measures(
        table(spark, "a b", rows), ["a", "b"], place=sequences.total_before(F.lit(1))
    )
    assert sorted(
        (row["place"], (row["a"], row["b"])) for row in collect_records(numbered)
    ) == list(enumerate(sorted(rows)))


@pytest.mark.parametrize("filter_words", [8, 2**21])
def test_bloom_filter_semi_join_has_no_false_negatives_or_positives(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    left_df = spark.range(5000).selectExpr("string(id % 1000) AS key", "id")
    matched_df = semi_join(
        left_df, spark.range(0, 2000, 7).selectExpr("string(id) AS key"), "key"
    )
    assert sorted(row["id"] for row in collect_records(matched_df)) == [
        n for n in range(5000) if n % 1000 % 7 == 0
    ]


def test_tiled_self_join_returns_each_pair_once(spark):
    groups = {"large": range(23), "pair": range(2), "single": range(1)}
    members = table(
        spark,
        "name item",
        [(name, item) for name, items in groups.items() for item in items],
    )
    actual = collect_records(tiled_self_join(members, ["name"], "item", 4))
    pairs = [(row["name"], row["a"]["item"], row["b"]["item"]) for row in actual]
    assert sorted(pairs) == sorted(
        (name, *pair)
        for name, items in groups.items()
        for pair in combinations(items, 2)
    )


@pytest.mark.parametrize("large_baskets", [2, 5, 70])
def test_frequent_itemsets_match_brute_force(spark, chance, large_baskets):
    baskets = [chance.sample(range(14), chance.randint(1, 4)) for _ in range(60)]
    baskets += [
        chance.sample(range(4, 12 + large_baskets // 2), 6)
        for _ in range(large_baskets)
    ]
    df = table(
        spark,
        "basket product",
        [(key, item) for key, items in enumerate(baskets) for item in items * 2],
    )
    support = Counter(
        subset
        for items in baskets
        for k in range(2, 7)
        for subset in combinations(sorted(items), k)
    )

    actual = collect_records(
        union_by_name(
            Baskets(df, ["basket"], "product", giant_above=4).frequent_sets(3)
        )
    )
    assert sorted((tuple(row["items"]), row["support"]) for row in actual) == sorted(
        (items, count) for items, count in support.items() if count >= 3
    )


def test_oversized_basket_is_counted_without_enumerating_pairs(spark):
    """Enumerating all pairs in the oversized basket would take 20 billion comparisons."""
    oversized_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS product")
    small_df = spark.range(400_000).selectExpr(
        "id DIV 2 AS basket", "id % 200000 AS product"
    )
    pairs = Baskets(oversized_df.union(small_df), ["basket"], "product").frequent_pairs(
        3
    )
    assert collect_records(pairs.groupBy("support").count()) == [
        {"support": 3, "count": 100_000}
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    nodes = chance.sample(range(1000), 400)
    edges = [*pairwise(nodes[:150]), *[(nodes[150], leaf) for leaf in nodes[150:250]]]
    edges += [tuple(chance.choices(nodes[250:], k=2)) for _ in range(90)]
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])

    actual = collect_records(connected_components(table(spark, "a b", edges), "a", "b"))
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted((row["node"], row["root"]) for row in actual) == expected


def test_pagerank_matches_exact_solution_within_tolerance(spark, chance):
    hub_edges = {(0, leaf): chance.randint(3, 500) for leaf in range(1, 40)}
    random_edges = {
        tuple(sorted(chance.sample(range(20, 70), 2))): chance.randint(3, 9)
        for _ in range(80)
    }
    edges = (
        hub_edges
        | random_edges
        | dict.fromkeys(pairwise(range(40, 90)), 3)
        | {(90, 91): 4}
    )
    weights = np.zeros((92, 92))
    for (a, b), weight in edges.items():
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(92) - 0.85 * weights / weights.sum(axis=0), np.full(92, 0.15 / 92)
    )

    edges_df = symmetrize_edges(
        table(spark, "a b w", [(*edge, w) for edge, w in edges.items()]), "a", "b", "w"
    )
    scores = [
        row["score"]
        for row in sorted(
            collect_records(pagerank(edges_df)), key=lambda row: row["node"]
        )
    ]
    assert scores == pytest.approx(expected, rel=5e-4)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


def test_community_detection_recovers_cliques_connected_by_hub(spark):
    cliques = [frozenset(range(start, start + 6)) for start in range(0, 36, 6)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)] + [
        (99, n, 6) for n in range(36)
    ]
    nodes_by_community = defaultdict(set)
    for row in collect_records(
        communities(symmetrize_edges(table(spark, "a b w", edges), "a", "b", "w"))
    ):
        nodes_by_community[row["community"]].add(row["node"])
    assert {frozenset(members - {99}) for members in nodes_by_community.values()} - {
        frozenset()
    } == set(cliques)


def test_community_detection_stops_only_when_no_merge_improves_modularity(
    spark, chance
):
    edges = {
        tuple(sorted(chance.sample(range(150), 2))): chance.choice([1, 1, 1, 40])
        for _ in range(300)
    }
    edges_df = symmetrize_edges(
        table(spark, "a b w", [(*edge, w) for edge, w in edges.items()]), "a", "b", "w"
    )
    community_by_node = {
        row["node"]: row["community"] for row in collect_records(communities(edges_df))
    }
    pair_weights, strength = Counter(), Counter()
    for (a, b), weight in edges.items():
        for src, dst in ((a, b), (b, a)):
            pair_weights[community_by_node[src], community_by_node[dst]] += weight
            strength[community_by_node[src]] += weight
    assert all(
        a == b or w * strength.total() <= strength[a] * strength[b]
        for (a, b), w in pair_weights.items()
    )


def test_high_degree_hub_merges_multiple_neighbors_per_iteration(spark, monkeypatch):
    step_calls = []

    def spy_step(df, **metrics):
        step_calls.append(df)
        assert len(step_calls) <= 15
        return step(df, **metrics)

    monkeypatch.setattr("lastro.operators.communities.step", spy_step)
    edges = [
        edge
        for neighbor in range(1, 451)
        for edge in ((0, neighbor, 1), (neighbor, neighbor, 1))
    ]
    actual = collect_records(
        communities(symmetrize_edges(table(spark, "a b w", edges), "a", "b", "w"))
    )
    # Merging a neighbor into the hub improves modularity while 3 * (450 + 3 * merged_neighbors) < 1800.
    assert Counter(Counter(row["community"] for row in actual).values()) == {
        51: 1,
        1: 400,
    }


def _compute_edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("segments", [None, 4, 7])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(
    spark, chance, segments
):
    def add_typos(text: str) -> str:
        for _ in range(chance.randint(0, 2)):
            pos = chance.randrange(len(text) + 1)
            text = (
                text[:pos]
                + chance.choice(["", "a", "😀", "z"])
                + text[pos + chance.randint(0, 1) :]
            )
        return text

    base_texts = [
        "".join(chance.choices("abcé😀", k=length))
        for length in (1, 2, 3, 5, 7, 8, 13, 30)
    ]
    rows = [
        (chance.choice("xxy"), add_typos(base_text))
        for base_text in base_texts
        for _ in range(40)
    ]
    pairs = [
        (x, a, b, _compute_edit_distance(a, b))
        for (x, a), (y, b) in combinations(sorted(set(rows)), 2)
        if x == y
    ]

    actual = collect_records(
        find_similar_texts(
            table(spark, "block name", rows), ["block"], "name", segments
        )
    )
    assert sorted(
        (row["block"], *sorted([row["a"], row["b"]]), row["edits"]) for row in actual
    ) == [pair for pair in pairs if pair[-1] <= 2]

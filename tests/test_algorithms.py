"""Test operators with non-trivial algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from oncoweave.operators import joins, sequences, similarity
from oncoweave.operators.graphs import connected_components, trace_roots
from oncoweave.operators.itemsets import frequent_itemsets
from oncoweave.operators.linking import Linkage
from oncoweave.operators.similarity import find_similar_sets
from tests.comparison import assert_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("crowd_limit", [1_000, 20])
def test_sequence_operators_match_brute_force(spark, rng, monkeypatch, crowd_limit):
    monkeypatch.setattr(sequences, "CROWD_LIMIT", crowd_limit)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    rows = [
        (rng.choice(keys), n, rng.random() < 0.2)
        for n in rng.sample(range(-200, 200), 120)
    ]

    def add_window_columns(df, order):
        df = order.previous(df, "before")
        df = order.following(df, "flagged_after", among=F.col("flag"))
        return order.running_count(df, "flags", among=F.col("flag"))

    df = spark.createDataFrame(rows, "key string, n long, flag boolean")
    result_df = sequences.order_by_number(["key"], "n", segment_bits=4).apply(
        df, add_window_columns
    )
    assert_rows(
        result_df.select("n", "before.n", "flagged_after.n", "flags"),
        [
            (
                n,
                max((m for k, m, _ in rows if k == key and m < n), default=None),
                min(
                    (m for k, m, flag in rows if k == key and m > n and flag),
                    default=None,
                ),
                sum(flag for k, m, flag in rows if k == key and m <= n),
            )
            for key, n, _ in rows
        ],
    )


def test_trace_roots_handles_long_chains_cycles_and_missing_parents(spark, rng):
    parents = {0: None} | {n: n - 1 for n in range(1, 70)}
    parents |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 101, 110: 999, 111: 110}
    parents |= {n: rng.choice([None, *range(190, 260)]) for n in range(200, 260)}

    def find_root(node):
        start, depth = node, 0
        while parents[node] in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return (
            (start, node, depth, -node)
            if depth <= len(parents)
            else (start, None, None, None)
        )

    nodes = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert_rows(
        trace_roots(nodes.withColumn("facts", -F.col("node"))), map(find_root, parents)
    )


def test_connected_components_of_paths_stars_and_random_edges(spark, rng):
    edges = [*pairwise(range(60)), *pairwise(rng.sample(range(100, 200), 100))]
    edges += [(399, n) for n in range(300, 340)]
    edges += [(500, 500), (0, 1), (1, 0), (10**18, 10**18 + 1)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(110)]
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        [(node, min(component)) for node, component in components.items()],
    )


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("date_limit", [2, 99])
def test_linkage_matches_naive_three_way_join(spark, rng, null_safe, date_limit):
    people, days = [None, 1, 2, 3], [None, *range(8)]
    ids = [*[None, 0] * 6, *range(1, 12)]
    libraries = [(rng.choice(people), rng.choice(ids), n) for n in range(150)]
    specimens = [(rng.choice(ids), rng.choice(days)) for _ in range(30)]
    results = [(rng.choice(people), rng.choice(days), n) for n in range(30)]

    def keys_match(a, b):
        return a == b and (null_safe or a is not None)

    links = Linkage("person", "id", "day", null_safe, date_limit).link(
        spark.createDataFrame(libraries, "person int, id int, library int"),
        spark.createDataFrame(specimens, "id int, day int"),
        spark.createDataFrame(results, "person int, day int, result int"),
    )
    assert_rows(
        links.select("person", "id", "day", "library", "result"),
        {
            (person, library_specimen_id, day, library, result)
            for person, library_specimen_id, library in libraries
            for specimen_id, day in specimens
            if keys_match(library_specimen_id, specimen_id)
            for result_person, result_day, result in results
            if keys_match(person, result_person) and keys_match(day, result_day)
        },
    )


@pytest.mark.parametrize("threshold", [0.35, 0.6])
def test_find_similar_sets_matches_brute_force(spark, rng, threshold):
    base_sets = [rng.sample(range(25), rng.randint(2, 12)) for _ in range(12)]
    sets = {
        (rng.choice([0] * 8 + list(range(16))), set_id): {
            *(item for item in rng.choice(base_sets) if rng.random() < 0.85),
            *rng.sample(range(400), rng.randint(0, 2)),
            999,
        }
        for set_id in range(200)
    }
    expected = [
        (*a, *b, len(sets[a] & sets[b]), jaccard)
        for a, b in combinations(sorted(sets), 2)
        if a[0] != b[0] and min(len(sets[a]), len(sets[b])) >= 4
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert any(pair[-1] == 0.6 for pair in expected)
    rows = [(*key, item) for key, items in sets.items() for item in items]
    items = spark.createDataFrame(rows + rows[:50], "owner int, set_id int, item long")
    assert_rows(find_similar_sets(items, threshold, min_size=4), expected)


def test_frequent_itemsets(spark, rng):
    items = ["a", "a;b", "b", "c", "é", "", "g"]
    baskets = [rng.sample(items, rng.randint(0, 6)) for _ in range(80)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in combinations(sorted(basket), size)
    )
    itemsets_df = frequent_itemsets(
        spark.createDataFrame(zip(baskets), "x array<string>"), "x", 9
    )
    assert_rows(
        itemsets_df, [(subset, count) for subset, count in counts.items() if count >= 9]
    )


def test_frequent_itemsets_handles_a_very_long_transaction(spark):
    baskets = [list(range(1_000)), [1, 2], *([n] for n in range(1_000))]
    itemsets_df = frequent_itemsets(
        spark.createDataFrame(zip(baskets), "x array<int>"), "x", 2
    )
    assert_rows(itemsets_df.where("size(x) > 1"), [((1, 2), 2)])


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_similar_sets_of_frequent_items_are_found_across_set_sizes(
    spark, rng, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "LARGE_SET", 8)
    sets = [set(rng.sample(range(24), rng.randint(1, 14))) for _ in range(150)]
    expected = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]
    rows = [(owner, 0, item) for owner, items in enumerate(sets) for item in items]
    pairs = find_similar_sets(
        spark.createDataFrame(rows, "owner int, set_id int, item long"), threshold
    )
    assert_rows(pairs.select("owner_a", "owner_b"), expected)


def test_frequent_items_generate_few_candidate_pairs(spark, rng, monkeypatch):
    rows = [
        (owner, 0, item) for owner in range(4000) for item in rng.sample(range(500), 12)
    ]
    original_candidates = similarity._candidates
    candidate_counts = []

    def spy_on_candidates(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(similarity, "_candidates", spy_on_candidates)
    find_similar_sets(
        spark.createDataFrame(rows, "owner int, set_id int, item long"), 0.6
    )
    assert 0 < candidate_counts[0] < 5 * 4000


@pytest.mark.parametrize(("lefts", "rights"), [(400, 400), (2, 80_000)])
def test_skewed_key_is_spread_across_partitions_by_output_size(
    spark, monkeypatch, lefts, rights
):
    monkeypatch.setattr(joins, "LANE_ROWS", 1000)
    left = spark.range(-2, lefts).selectExpr("IF(id < 0, id, NULL) AS key", "id AS a")
    right = spark.range(-1, rights).selectExpr("IF(id < 0, id, NULL) AS key", "id AS b")
    pairs = joins.join_many_to_many(left, right, ["key"], null_safe=True)
    pairs = pairs.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == lefts * rights + 1
    assert pairs.task.nunique() > 64 and pairs.task.value_counts().max() < 10_000


def test_skewed_key_replication_scales_linearly_with_input_rows(spark):
    def count_replicated_rows(num_rows: int) -> int:
        df = spark.range(num_rows).selectExpr("string(NULL) AS key")
        salt_grid = joins._compute_salt_grids(df, df, ["key"]).first()
        return num_rows * (salt_grid["_left_lanes"] + salt_grid["_right_lanes"])

    assert count_replicated_rows(1_000_000) <= 10 * count_replicated_rows(100_000)


@pytest.mark.parametrize(("lefts", "rights"), [(300, 400), (2, 30_000), (30_000, 2)])
def test_join_emits_each_pair_once_when_salt_buckets_are_capped(
    spark, monkeypatch, lefts, rights
):
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
    monkeypatch.setattr(joins, "MAX_LANES", 16)
    left = spark.range(-2, lefts).selectExpr("IF(id < 0, id, NULL) AS key", "id AS a")
    right = spark.range(-1, rights).selectExpr("IF(id < 0, id, NULL) AS key", "id AS b")
    pairs = joins.join_many_to_many(left, right, ["key"], null_safe=True)
    pairs = pairs.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == lefts * rights + 1
    assert 4 < pairs.task.nunique() < 32

"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright, xxhash64

from tests.support import sorted_column_values, create_df, get_physical_plan, rows
from viewmill.functions.clock import HOUR
from viewmill.operators import graph, intervals, joins
from viewmill.operators.passes import ObservedMetrics
from viewmill.operators.running import with_preceding_aggregates, with_row_number
from viewmill.schemas import BIGINT, TEXT, record
from viewmill.sources.workspace import Workspace


def table(spark, data, **columns):
    return create_df(
        spark, record(**columns), (dict(zip(columns, row, strict=True)) for row in data)
    )


@pytest.fixture
def saved_tables(monkeypatch):
    """Record one entry per intermediate table written by Workspace.save."""
    calls, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace, "save", lambda self, df: calls.append(1) or original_save(self, df)
    )
    return calls


def test_preceding_aggregates_carry_across_blocks(spark):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-200, 200), 120))
    data = {key: [rng.randrange(-9, 10) for _ in positions] for key in (None, "a")}
    input_rows = [
        (key, *pair)
        for key, values in data.items()
        for pair in zip(positions, values, strict=True)
    ]
    aggregates = {"total": (F.sum, "value"), "highest": (F.max, "value")}
    input_df = table(spark, input_rows, key=TEXT, place=BIGINT, value=BIGINT)
    result = with_preceding_aggregates(
        input_df, ["key"], "place", shiftright("place", 4), **aggregates
    )
    assert rows(result, "key", "place", "total", "highest") == [
        (key, *row)
        for key, values in data.items()
        for row in zip(
            positions,
            [None, *accumulate(values)],
            [None, *accumulate(values, max)],
            strict=False,
        )
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        spark.range(5000), [col("id") % 3, desc("id")], "place"
    )
    expected_order = sorted(range(5000), key=lambda i: (i % 3, -i))
    assert rows(numbered_df) == list(enumerate(expected_order, 1))


@pytest.mark.parametrize("words", [1, 1 << 21], ids=["one word", "ample"])
def test_unseen_keys_use_null_safe_equality(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    increment = table(spark, [("a",), ("b",), ("",), (None,)], key=TEXT)
    history = table(spark, [("a",), ("a",), ("B",), (None,), (None,)], key=TEXT)
    assert rows(joins.unseen(increment, history, ["key"])) == [("",), ("b",)]
    assert rows(joins.unseen(increment.union(increment), history)) == [("",), ("b",)]


@pytest.mark.parametrize(
    ("words", "strays"), [(1, 100_000), (1024, 2000), (1 << 21, 0)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, strays
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    history = spark.range(100_000)
    increment = spark.range(96_000, 101_000)
    candidate_ids = set(
        sorted_column_values(joins.approx_semi_join(history, increment), "id")
    )
    assert set(range(96_000, 100_000)) <= candidate_ids
    assert len(candidate_ids) <= 4000 + strays
    assert sorted_column_values(joins.unseen(increment, history, ["id"]), "id") == list(
        range(100_000, 101_000)
    )


@pytest.mark.parametrize("limit", [1000, 1 << 20])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, monkeypatch, settings, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names_df = table(spark, [("x" * 2000,), (None,)], name=TEXT)
    joined_df = table(spark, [("y",)], name=TEXT).join(
        joins.broadcast_if_small(names_df), "name"
    )
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == (limit > 2000)


def test_group_totals_and_lookups_with_a_hot_key(spark):
    data = [("hot" if n % 3 else f"k{n % 50}", n) for n in range(6000)]
    totals = Counter()
    for key, value in data:
        totals[key] += value
    input_df = table(spark, data, key=TEXT, n=BIGINT)
    expected = sorted((key, n, totals[key]) for key, n in data)
    assert (
        rows(joins.with_group_totals(input_df, "key", "n", total=(F.sum, "n")))
        == expected
    )
    lookup_df = table(spark, totals.items(), key=TEXT, total=BIGINT)
    assert rows(joins.salted_lookup(input_df, lookup_df, ["key"], "n")) == expected


def test_observed_metrics_are_correct_when_downstream_result_is_empty(spark):
    metrics = ObservedMetrics(
        spark.range(100), everything=True, even=col("id") % 2 == 0
    )
    empty_df = (
        metrics.rows.filter(xxhash64("id") == 0)
        .distinct()
        .join(spark.range(10**9), "id")
    )
    assert empty_df.collect() == []
    assert metrics.counts() == {"everything": 100, "even": 50}


def test_observed_metrics_do_not_double_count_recomputed_partitions(spark):
    metrics = ObservedMetrics(spark.range(100), everything=True)
    # A sort reads its input twice (to sample, then to shuffle), which simulates a retry after executor loss.
    assert len(metrics.rows.orderBy(xxhash64("id")).collect()) == 100
    assert metrics.counts() == {"everything": 100}


@pytest.mark.parametrize("blocks_per_task", [0, 4, 1000])
def test_concurrency_of_overlapping_intervals_on_multiple_devices(
    spark, monkeypatch, blocks_per_task
):
    monkeypatch.setattr(intervals, "BLOCKS_PER_TASK", blocks_per_task)
    rng, tick = random.Random(2), HOUR // 2
    starts = [rng.randrange(-300, 900) for _ in range(150)]
    data = [
        (rng.choice(["a", "b", None]), start, start + rng.choice([1, 1, 2, 5, 5, 9]))
        for start in starts
    ]
    data.append(("a", 10, 500))
    spans = [
        (None, device, start * tick, end * tick) for device, start, end in data * 2
    ]
    input_df = table(spark, spans, home=TEXT, box=TEXT, start=BIGINT, end=BIGINT)
    steps = rows(
        intervals.concurrency(input_df, "home", ["box"]), "instant", "change", "level"
    )

    def count_active(ts):
        return len({device for device, start, end in data if start <= ts < end})

    sorted_steps = sorted(steps, key=lambda step: (step[0], step[1], step[1] * step[2]))
    assert [level for *_, level in sorted_steps] == list(
        accumulate(change for _, change, _ in sorted_steps)
    )
    final_levels = {instant // tick: level for instant, _, level in sorted_steps}
    assert final_levels == {ts: count_active(ts) for ts in final_levels}
    assert {
        ts for ts in range(-300, 1000) if count_active(ts - 1) != count_active(ts)
    } <= final_levels.keys()


def test_concurrency_levels_and_probes_for_normal_and_skewed_groups(spark):
    rng, probes = random.Random(3), [-HOUR, 30 * HOUR]
    devices = [("hotel", "lobby")] * 200 + [
        ("hotel", f"room{n % 50}") for n in range(200)
    ]
    devices += [
        (home, device)
        for home in (None, *map(str, range(40)))
        for device in ("a", "a", "b", "b", None, None)
    ]
    starts = [(home, device, rng.randrange(-5, 20)) for home, device in devices]
    spans = [
        (home, device, start * HOUR, (start + rng.randint(1, 9)) * HOUR)
        for home, device, start in starts
    ]
    input_df = table(spark, spans, home=TEXT, box=TEXT, start=BIGINT, end=BIGINT)
    steps = rows(
        intervals.concurrency(input_df, "home", ["box"], probes),
        "home",
        "instant",
        "change",
        "level",
    )

    def count_active(target_home, ts):
        return len(
            {
                device
                for home, device, start, end in spans
                if home == target_home and start <= ts < end
            }
        )

    final_levels = {
        (home, instant): level
        for home, instant, _, level in sorted(steps, key=lambda step: step[2])
    }
    assert final_levels == {key: count_active(*key) for key in final_levels}
    endpoints = {(home, ts) for home, _, *bounds in spans for ts in bounds}
    assert {
        (home, ts)
        for home, ts in endpoints
        if count_active(home, ts - 1) != count_active(home, ts)
    } <= final_levels.keys()
    assert {
        (home, probe) for home, _ in devices for probe in probes
    } <= final_levels.keys()


def random_edges(seed):
    """Generate (node, hub) links forming a chain, a cycle, a large hub and random noise, with shuffled node IDs."""
    rng = random.Random(seed)
    nodes = [f"n{i:03}" for i in range(300)]
    rng.shuffle(nodes)
    edges = [*pairwise(nodes[:60]), *pairwise([*nodes[60:90], nodes[60]])]
    links = {(node, f"edge{i}") for i, edge in enumerate(edges) for node in edge}
    links |= {(node, "large") for node in nodes[90:190]}
    return sorted(
        links
        | {(rng.choice(nodes[50:]), f"hub{rng.randrange(110)}") for _ in range(170)}
    )


def shortest_distances(source, links):
    hubs_by_node = defaultdict(set)
    nodes_by_hub = defaultdict(set)
    for node, hub in links:
        hubs_by_node[node].add(hub)
        nodes_by_hub[hub].add(node)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in {
            other for hub in hubs_by_node[node] for other in nodes_by_hub[hub]
        } - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    links = random_edges(seed)
    component_ids = {node: min(shortest_distances(node, links)) for node, _ in links}
    components = graph.connected_components(table(spark, links, node=TEXT, hub=TEXT))
    assert rows(components) == [
        pair for pair in sorted(component_ids.items()) if pair[0] != pair[1]
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_sources(spark, monkeypatch, seed):
    monkeypatch.setattr(graph, "HUB_PART_NODES", 16)
    links = random_edges(seed)
    sources = random.Random(seed).sample(sorted({node for node, _ in links}), 5)
    candidates = sorted(
        (hops, source, node)
        for source in sources
        for node, hops in shortest_distances(source, links).items()
    )
    expected = {
        node: (node, hops, source) for hops, source, node in reversed(candidates)
    }
    result = graph.find_nearest_sources(
        table(spark, links, node=TEXT, hub=TEXT), table(spark, zip(sources), node=TEXT)
    )
    assert rows(result) == sorted(expected.values())


def test_long_chain_converges_in_few_iterations(spark, saved_tables):
    nodes = [f"n{i:04}" for i in range(1000)]
    links = table(
        spark,
        [(node, edge[0]) for edge in pairwise(nodes) for node in edge],
        node=TEXT,
        hub=TEXT,
    )
    assert rows(graph.connected_components(links)) == [
        (node, nodes[0]) for node in nodes[1:]
    ]
    result = graph.find_nearest_sources(links, table(spark, [(nodes[0],)], node=TEXT))
    assert rows(result) == [(node, hops, nodes[0]) for hops, node in enumerate(nodes)]
    assert len(saved_tables) < 50

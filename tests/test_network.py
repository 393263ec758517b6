"""Tests for flow detection, cycle detection and graph algorithms, using graphs with known results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from tallyward.operators.facts import filter_transfers
from tallyward.operators.graph import communities
from tallyward.operators.graph.cases import assemble_cases, find_suspicious_payments
from tallyward.operators.graph.communities import find_communities
from tallyward.operators.graph.components import find_networks
from tallyward.operators.graph.exposure import trace_funds
from tallyward.operators.monitoring.cycles import find_round_trips
from tallyward.operators.monitoring.flows import find_pass_through, find_scatter_gather
from tallyward.queries import network
from tallyward.queries.common import load_facts
from tallyward.queries.patterns_sql import (
    RAPID_PASS_THROUGH,
    ROUND_TRIP_CYCLES,
    SCATTER_GATHER,
)
from tests.awkward import write_extracts
from tests.builders import at, make_facts_df, on, payment, generate_random_payments
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.events import recorded_work


def chain(accounts, amount: float = 100, day: int = 0, **overrides) -> list[dict]:
    return [
        payment(src, dst, amount, at(day, hours=hop), **overrides)
        for hop, (src, dst) in enumerate(pairwise(accounts))
    ]


def find_connected_components(edges) -> dict[str, str]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def modularity(edges, community_by_node: dict[str, str]) -> float:
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    internal_edge_count = sum(
        community_by_node[src] == community_by_node[dst] for src, dst in edges
    )
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("busy_from", [1, 100])
def test_pass_through_matches_only_latest_incoming_payment(spark, busy_from):
    facts_df = make_facts_df(
        spark,
        [
            payment("early", "M", 100, at(0)),
            *(
                payment(sender, "M", amount, at(1))
                for sender, amount in (("b", 200), ("c", 200), ("a", 150))
            ),
            payment("M", "too small for the last", 100, at(1, seconds=1)),
            payment("M", "same moment", 95, at(1)),
            payment("M", "just in time", 180, at(2)),
            payment("M", "too late", 180, at(2, microseconds=1)),
        ],
    )
    result_df = find_pass_through(facts_df, busy_from=busy_from).select(
        "counterparty_id", "source_id"
    )
    assert_same_rows(result_df, [("same moment", "early"), ("just in time", "b")])


@pytest.mark.parametrize(("busy_from", "minutes"), [(1, 10), (300, 90), (300, 3000)])
def test_time_bucketing_does_not_change_pass_through_results(
    spark, awkward_data, busy_from, minutes
):
    result_df = find_pass_through(
        load_facts(spark, awkward_data),
        busy_from=busy_from,
        slot=timedelta(minutes=minutes),
    )
    assert_matches_sql(result_df, RAPID_PASS_THROUGH, awkward_data)
    assert not result_df.filter("customer_id = 'HUB'").isEmpty()


def test_scatter_gather_counts_hubs_as_intermediaries_without_expanding_them(spark):
    hub_payments = [
        payment(f"in{n}", hub, 1, at(0)) for n in range(3000) for hub in "HG"
    ]
    hub_payments += [
        payment(hub, f"out{n}", 1, at(1)) for n in range(3000) for hub in "HG"
    ]
    result_df = find_scatter_gather(
        make_facts_df(spark, hub_payments + chain(["in7", "quiet", "out9"]))
    )
    assert collect_rows(result_df) == [("in7", "out9", on(0), 3)]


def test_scatter_gather_avoids_joining_accounts_that_share_only_one_of_three_hubs(
    spark, tmp_path
):
    def make_hub_payments(prefix: str, hubs: str, num_accounts: int) -> list[dict]:
        if prefix.startswith("in"):
            return [
                payment(f"{prefix}{n}", hub, 1, at(0))
                for n in range(num_accounts)
                for hub in hubs
            ]
        return [
            payment(hub, f"{prefix}{n}", 1, at(1))
            for n in range(num_accounts)
            for hub in hubs
        ]

    payments = (
        make_hub_payments("in", "ABC", 500)
        + make_hub_payments("out", "CDE", 500)
        + make_hub_payments("out of AB", "AB", 600)
        + make_hub_payments("into DE", "DE", 600)
    )
    with recorded_work(spark, tmp_path / "log") as metrics:
        result_rows = collect_rows(
            find_scatter_gather(
                make_facts_df(spark, payments + make_hub_payments("inside", "CDE", 1))
            )
        )
    assert sorted(result_rows) == sorted(
        ("inside0", f"out{n}", on(0), 3) for n in range(500)
    )
    assert sum(metrics.shuffled_rows) < 500 * 500


@pytest.mark.parametrize("limit", [0, 60])
def test_hub_threshold_does_not_change_scatter_gather_or_round_trip_results(
    spark, sample_data, tmp_path, limit
):
    accounts = [*"HGF" * 6, *(f"q{n}" for n in range(25))]
    data = write_extracts(
        tmp_path,
        sample_data,
        {"silver_transactions": generate_random_payments(3, 900, accounts, range(9))},
    )
    round_trips_df = find_round_trips(load_facts(spark, data), hub_pairs=limit)
    assert_matches_sql(round_trips_df, ROUND_TRIP_CYCLES, data)
    assert round_trips_df.select("trip_length").distinct().count() == 5
    assert_matches_sql(
        find_scatter_gather(load_facts(spark, data), hub_paths=3 * limit),
        SCATTER_GATHER,
        data,
    )


def test_round_trips_avoid_join_explosion_at_bidirectional_hub(spark, tmp_path):
    payments = [
        row for n in range(1000) for row in chain([f"a{n}", "hub", f"b{n}", f"a{n}"])
    ]
    with recorded_work(spark, tmp_path / "log") as metrics:
        result_rows = collect_rows(
            find_round_trips(make_facts_df(spark, payments)).select(
                "customer_id", "trip_length"
            )
        )
    assert sorted(result_rows) == sorted((f"a{n}", 3) for n in range(1000))
    assert sum(metrics.shuffled_rows) < 100 * 1000


def test_round_trips_have_at_most_six_payments_and_may_revisit_accounts(spark):
    cycle_payments = chain("ABCDEFA") + chain("GHIJKLMG") + chain("NOPON", day=5)
    slow_cycle_payments = [
        payment(src, dst, 1000 * 0.901**hop, at(hop))
        for hop, (src, dst) in enumerate(pairwise("UVWXYZU"))
    ]
    result_df = find_round_trips(
        make_facts_df(spark, cycle_payments + slow_cycle_payments)
    ).select("customer_id", "trip_length", "returned_at")
    expected = [
        ("A", 6, at(hours=5)),
        ("N", 2, at(5, hours=3)),
        ("O", 2, at(5, hours=2)),
        ("U", 6, at(5)),
    ]
    assert_same_rows(result_df, expected)


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    payments = chain([f"c{n:04}" for n in range(1000)]) + [
        payment(f"s{n}", "hub", 1, at(0)) for n in range(500)
    ]
    networks_df = find_networks(
        make_facts_df(spark, [*payments, payment("solo", "solo", 1, at(0))])
    )
    sizes_df = networks_df.groupBy("network_id", "network_size").count()
    assert_same_rows(
        sizes_df, [("c0000", 1000, 1000), ("hub", 501, 501), ("solo", 1, 1)]
    )


def test_trace_funds_follows_longer_path_that_arrives_earlier(spark):
    payments = [
        payment("S", "A", 1, at(0), is_laundering=1),
        payment("A", "before", 1, at(0)),
    ]
    payments += [
        payment("A", "T", 1, at(9)),
        *chain("ABT", day=1),
        payment("T", "U", 1, at(2)),
    ]
    expected = [
        ("A", 1, at(0)),
        ("B", 2, at(1)),
        ("T", 2, at(1, hours=1)),
        ("U", 4, at(2)),
    ]
    assert_same_rows(trace_funds(make_facts_df(spark, payments)), expected)


def test_cliques_joined_by_one_payment_are_separate_communities(spark):
    edges = [*combinations("ABCD", 2), *combinations("EFGH", 2)]
    payments = [
        payment(src, dst, amount, at(0)) for src, dst in edges for amount in (1, 2)
    ]
    result_df = find_communities(
        make_facts_df(spark, [*payments, *chain("DE"), *chain("XY"), *chain("ZZ")])
    )
    assert_same_rows(
        result_df,
        [
            (member, community[0], len(community))
            for community in ("ABCD", "EFGH", "XY")
            for member in community
        ],
    )


def test_community_detection_converges_quickly_on_long_chain(spark, monkeypatch):
    steps, original_granted = [], communities._granted

    def spy_on_granted(proposals_df, step):
        steps.append(step)
        assert len(steps) < 30
        return original_granted(proposals_df, step)

    monkeypatch.setattr(communities, "_granted", spy_on_granted)
    accounts = [f"c{n:04}" for n in range(1000)]
    result_rows = collect_rows(find_communities(make_facts_df(spark, chain(accounts))))
    assert (
        modularity(
            list(pairwise(accounts)),
            {account: community_id for account, community_id, _ in result_rows},
        )
        > 0.9
    )


def test_communities_are_connected_modular_and_independent_of_row_order(
    spark, sample_data
):
    facts_df = load_facts(spark, sample_data)
    edges = collect_rows(
        filter_transfers(facts_df).select("customer_id", "counterparty_id")
    )
    result_rows = collect_rows(network.account_communities(spark, sample_data))
    community_by_account = {
        account: community_id for account, community_id, _ in result_rows
    }

    internal_edges = [
        (src, dst)
        for src, dst in edges
        if community_by_account[src] == community_by_account[dst]
    ]
    assert (
        find_connected_components(
            internal_edges
            + [(account, account) for account in find_connected_components(edges)]
        )
        == community_by_account
    )
    assert {community_id: size for _, community_id, size in result_rows} == Counter(
        community_by_account.values()
    )
    assert modularity(edges, community_by_account) >= max(
        0.7, modularity(edges, find_connected_components(edges))
    )
    assert_same_rows(find_communities(facts_df.repartition(5, "amount")), result_rows)


def test_assemble_cases_classifies_case_shapes_and_account_roles(spark):
    paths_by_shape = {
        "direct": ["ab"],
        "chain": ["abcd"],
        "ring": ["abca"],
        "fan_out": ["ab", "acd", "ce"],
        "fan_in": ["acd", "bc"],
        "scatter_gather": ["abe", "ace", "ade"],
        "gather_scatter": ["acd", "bce"],
        "mixed": ["abca", "cd"],
    }
    # All cases reuse the same accounts and are spaced ten days apart.
    payments = [
        row
        for n, paths in enumerate(paths_by_shape.values())
        for path in paths
        for row in chain(path, day=10 * n)
    ]
    case_rows = assemble_cases(make_facts_df(spark, payments)).collect()
    assert {row.case_id: row.shape for row in case_rows} == {
        f"{on(10 * n)}/a": shape for n, shape in enumerate(paths_by_shape)
    }
    roles = {(row.shape, row.account_id): row.role for row in case_rows}
    assert [roles["chain", account] for account in "abd"] == ["source", "relay", "sink"]
    intermediary_roles = [
        roles[shape, "c"] for shape in ("fan_out", "fan_in", "gather_scatter")
    ]
    assert intermediary_roles == ["distributor", "collector", "hub"]


def test_unlabelled_payment_in_labelled_chain_is_suspicious(spark):
    payments = chain("abcd", is_laundering=1) + chain("xyz")
    payments[1]["is_laundering"] = None
    assert_same_rows(
        find_suspicious_payments(make_facts_df(spark, payments)).select("customer_id"),
        [("a",), ("b",), ("c",)],
    )


def test_every_suspicious_payment_belongs_to_exactly_one_case(spark, sample_data):
    case_rows = network.layering_cases(spark, sample_data).collect()
    suspicious_count = find_suspicious_payments(load_facts(spark, sample_data)).count()
    assert (
        sum(row.payments_in for row in case_rows)
        == sum(row.payments_out for row in case_rows)
        == suspicious_count
    )
    assert Counter(row.case_id for row in case_rows) == {
        row.case_id: row.case_accounts for row in case_rows
    }
    assert {"chain", "ring", "fan_out", "fan_in"} <= {row.shape for row in case_rows}

import itertools
import random
from collections import Counter, defaultdict

from fleetledger.operators import graph
from fleetledger.operators.fuzzy import find_single_edit_pairs
from fleetledger.operators.graph import connected_components, hop_distances
from fleetledger.queries import networks as queries
from fleetledger.sources.tables import read_table
from tests.support import collect_multiset, table

MEMBERSHIP_SCHEMA = "member string, group string"
IGNORED_SERIALS = (None, "0000000000")


def load(spark, folder, table_name, *columns):
    return set(collect_multiset(read_table(spark, folder, table_name).select(*columns)))


def read_employee_device_pairs(spark, folder, table_name, employee_col):
    employees = load(spark, folder, "master_employees", "employee_id")
    pairs = load(spark, folder, table_name, employee_col, "serial_number")
    return [
        pair
        for pair in pairs
        if pair[:1] in employees and pair[1] not in IGNORED_SERIALS
    ]


def build_adjacency(memberships, other_memberships=None):
    """Build an undirected adjacency map by enumerating every pair within each group."""
    by_group = defaultdict(set)
    neighbours = defaultdict(set)
    for member, group in (
        memberships if other_memberships is None else other_memberships
    ):
        by_group[group].add(member)
    for member, group in memberships:
        for other in by_group[group] - {member}:
            neighbours[member].add(other)
            neighbours[other].add(member)
    return neighbours


def compute_bfs_distances(neighbours, sources):
    distances, frontier = {}, set(sources)
    for hops in itertools.count(1):
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            other for node in frontier for other in neighbours.get(node, ())
        } - distances.keys()


def find_connected_components(neighbours, nodes):
    components = {}
    for node in nodes:
        if node not in components:
            reachable = compute_bfs_distances(neighbours, [node])
            components |= dict.fromkeys(reachable, (min(reachable), len(reachable)))
    return Counter((node, *component) for node, component in components.items())


def test_long_chain_and_large_clique_each_form_one_component(spark):
    names = [f"m{n:03d}" for n in range(300)]
    random.Random(1).shuffle(names)
    chain = [
        (name, str(n + offset)) for n, name in enumerate(names) for offset in (0, 1)
    ]
    clique = [(f"c{n:04d}", "crowd") for n in range(3_000)]
    isolated = [("alone", "own"), ("alone", "own"), ("x", None), ("y", None)]
    components = connected_components(
        table(spark, MEMBERSHIP_SCHEMA, chain + clique + isolated)
    )
    assert collect_multiset(components.drop("member")) == {
        ("m000", 300): 300,
        ("c0000", 3_000): 3_000,
    }


def test_hop_distances_use_shortest_path_in_cycle(spark, at_any_size):
    cycle = [(str(n), str((n + offset) % 7)) for n in range(7) for offset in (0, 1)]
    source_groups = table(spark, "group string", [("0",), ("0",), (None,), ("unused",)])
    distances = hop_distances(
        table(spark, MEMBERSHIP_SCHEMA, [*cycle, ("far", "island")]), source_groups
    )
    assert collect_multiset(distances) == Counter(zip("0123456", [1, 2, 3, 4, 3, 2, 1]))


def test_later_hops_scan_fewer_edges(spark, as_if_large, monkeypatch):
    edge_counts = []
    original_estimate = graph._members_before_pruning

    def estimate_spy(edges):
        edge_counts.append(edges.count())
        return original_estimate(edges)

    monkeypatch.setattr(graph, "_members_before_pruning", estimate_spy)
    clique = [(f"c{n}", "start") for n in range(100)]
    chain = [
        ("c0", "0"),
        *((str(n), str(n + offset)) for n in range(3) for offset in (0, 1)),
    ]
    source_groups = table(spark, "group string", [("start",)])
    distances = hop_distances(
        table(spark, MEMBERSHIP_SCHEMA, clique + chain), source_groups
    )
    assert collect_multiset(distances.select("hops")) == {
        (1,): 100,
        (2,): 1,
        (3,): 1,
        (4,): 1,
    }
    assert edge_counts[:2] == [106, 5]


def test_swap_groups_match_brute_force(spark, folder):
    owners = read_employee_device_pairs(
        spark, folder, "master_assets", "assigned_to_id"
    )
    users = read_employee_device_pairs(
        spark, folder, "master_enrollment", "primary_user"
    )
    adjacency = build_adjacency(owners, users)
    assert collect_multiset(
        queries.swap_groups(spark, folder)
    ) == find_connected_components(adjacency, adjacency)


def test_identity_clusters_match_brute_force(spark, folder):
    asset_serial_pairs = {
        (asset_id, serial)
        for table_name in ("master_assets", "asset_changes")
        for asset_id, serial in load(
            spark, folder, table_name, "asset_id", "serial_number"
        )
        if asset_id is not None
    }
    adjacency = build_adjacency(
        [
            row
            for row in asset_serial_pairs
            if row[1] not in (*IGNORED_SERIALS, "", "N/A")
        ]
    )
    expected = find_connected_components(
        adjacency, {asset_id for asset_id, _ in asset_serial_pairs}
    )
    assert collect_multiset(queries.device_identity_clusters(spark, folder)) == expected


def test_lost_device_exposure_matches_brute_force(spark, folder):
    statuses = load(spark, folder, "master_assets", "serial_number", "asset_status")
    usage_pairs = read_employee_device_pairs(
        spark, folder, "enrollment_feed", "primary_user"
    )
    exposed = {
        employee_id
        for employee_id, serial in usage_pairs
        if (serial, "Lost") in statuses
    }
    expected = compute_bfs_distances(build_adjacency(usage_pairs), exposed)
    assert collect_multiset(queries.lost_device_exposure(spark, folder)) == Counter(
        expected.items()
    )


def test_finds_each_single_edit_pair_exactly_once(spark):
    words = [
        "".join(word) for n in range(5) for word in itertools.product("ab?", repeat=n)
    ]

    def is_one_edit_apart(left, right):
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        shorter, longer = sorted((left, right), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    words_df = table(spark, "a string", [(word,) for word in words])
    expected = Counter(
        pair for pair in itertools.product(words, words) if is_one_edit_apart(*pair)
    )
    assert (
        collect_multiset(find_single_edit_pairs(words_df, words_df.toDF("b")))
        == expected
    )

"""Tests for shortest routes and connected components on edge-case lanes, verified by brute-force search."""

from collections import defaultdict
from itertools import pairwise, permutations

from haulhouse.dataset import Dataset
from haulhouse.reports.network import carrier_network_components, port_shortest_routes
from tests.awkward import CITIES, generate_edge_case_tables
from tests.samples import lane, write_extracts
from tests.support import collect_tuples


def test_shortest_routes_match_brute_force_search(spark, tmp_path):
    port, _, third_city, fourth_city, fifth_city, last_city = CITIES
    cycle_edges = [(*endpoints, "100") for endpoints in pairwise([*CITIES, port])]
    alternative_edges = [
        (port, third_city, "200"),
        (port, fourth_city, "900"),
        (third_city, fourth_city, "150"),
        (port, port, "1"),
    ]
    invalid_edges = [
        (port, last_city, "0"),
        (port, fifth_city, "-8"),
        (port, last_city, "n/a"),
        (port, None, "1"),
        (None, last_city, "1"),
    ]
    edges = [*cycle_edges, *alternative_edges, *invalid_edges, ("Upstream", port, "5")]
    lanes = [
        lane(f"L{n}", origin_city=origin, dest_city=dest, distance_km=km)
        for n, (origin, dest, km) in enumerate(edges)
    ]
    dataset = Dataset(
        spark,
        write_extracts(
            tmp_path, raw_lanes=lanes, cities=generate_edge_case_tables()["cities"]
        ),
    )
    min_km_by_edge = {}
    for origin, dest, km in collect_tuples(
        dataset.lanes, "origin_city", "dest_city", "distance_km"
    ):
        if None not in (origin, dest, km) and km > 0:
            min_km_by_edge.setdefault((origin, dest), km)
    cities = {city for edge in min_km_by_edge for city in edge}
    ports = collect_tuples(dataset.table("cities").filter("is_port"), "city")
    routes = defaultdict(list)
    for num_legs in range(1, len(cities)):
        for path in permutations(cities, num_legs + 1):
            if path[:1] in ports and all(
                edge in min_km_by_edge for edge in pairwise(path)
            ):
                routes[path[0], path[-1]].append(
                    (sum(min_km_by_edge[edge] for edge in pairwise(path)), num_legs)
                )

    expected = sorted(
        (*endpoints, *min(candidates)) for endpoints, candidates in routes.items()
    )
    assert any(num_legs > 1 for *_, num_legs in expected)
    assert collect_tuples(port_shortest_routes(spark, dataset.location)) == expected


def test_connected_components_match_per_carrier_reachability(spark, awkward):
    neighbours = defaultdict(set)
    for carrier_id, *endpoints in collect_tuples(
        Dataset(spark, awkward).star.facts, "carrier_id", "origin_city", "dest_city"
    ):
        if None not in (carrier_id, *endpoints):
            for city in endpoints:
                neighbours[carrier_id, city].update(endpoints)
    expected = []
    for (carrier_id, city), component in sorted(neighbours.items()):
        while (
            expanded := component.union(
                *[neighbours[carrier_id, member] for member in component]
            )
        ) != component:
            component = expanded
        expected.append((carrier_id, city, min(component), len(component)))
    assert collect_tuples(carrier_network_components(spark, awkward)) == expected != []

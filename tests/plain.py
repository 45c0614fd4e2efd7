"""Brute-force, pure-Python reference implementations of operators, shared by several test modules."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations

from tests.builders import ms_to_datetime


def city_versions(changes: Iterable[tuple]) -> list[tuple]:
    """Build the SCD Type 2 dimension for ``CITIES`` by applying changes sequentially."""
    versions, open_versions = [], {}
    for op, ts_ms, _, key, city, note in sorted(
        set(changes), key=lambda change: change[1:3]
    ):
        if key in open_versions and (op == "d" or open_versions[key][1] != city):
            open_versions.pop(key)[4:] = ms_to_datetime(ts_ms), False
        if op != "d" and key not in open_versions:
            open_versions[key] = [key, city, note, ms_to_datetime(ts_ms), None, True]
            versions.append(open_versions[key])
    return list(map(tuple, versions))


def city_state(changes: Iterable[tuple]) -> list[tuple]:
    """Return the current rows of ``CITIES`` after applying the changes."""
    latest_by_key = {
        change[3]: change for change in sorted(changes, key=lambda change: change[1:3])
    }
    return [change[3:] for change in latest_by_key.values() if change[0] != "d"]


def count_shared_baskets(basket_items: Iterable[tuple]) -> Counter:
    """Count the baskets in which each ordered pair of items co-occurs."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    return Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )


def reference_pagerank(basket_items: Iterable[tuple], steps: int) -> list[tuple]:
    """Return each item with its degree and weighted PageRank in the co-occurrence graph."""
    weights = count_shared_baskets(basket_items)
    weighted_degree = Counter()
    degree = Counter()
    for (item, _), weight in weights.items():
        weighted_degree[item] += weight
        degree[item] += 1
    scores = dict.fromkeys(weighted_degree, 1 / max(len(weighted_degree), 1))
    for _ in range(steps):
        contributions = Counter()
        for (item, neighbour), weight in weights.items():
            contributions[neighbour] += scores[item] * weight / weighted_degree[item]
        scores = {
            item: 0.15 / len(weighted_degree) + 0.85 * contributions[item]
            for item in weighted_degree
        }
    return [(item, degree[item], score) for item, score in scores.items()]

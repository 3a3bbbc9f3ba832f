"""Reference implementations of the graph and rating jobs, computed over all driver pairs."""

from collections import Counter, defaultdict
from itertools import permutations
from operator import itemgetter
from statistics import fmean

from tests.support.plain_cleaning import group_by, race_key
from tests.support.tables import sql_rows


def teammate_components(data_dir):
    teammates = defaultdict(set)
    for pair in sql_rows(data_dir, "teammate_head_to_head"):
        teammates[pair["driver_a"]].add(pair["driver_b"])
        teammates[pair["driver_b"]].add(pair["driver_a"])
    for driver in {row["driver_id"] for row in sql_rows(data_dir, "merge_feeds")}:
        component, frontier = set(), {driver}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in teammates[node]
            } - component
        yield driver, min(component), len(component), len(teammates[driver])


def driver_pagerank(data_dir):
    classified_starts = [
        start for start in sql_rows(data_dir, "starts") if start["place"] is not None
    ]
    edge_weights = Counter(
        (loser["driver_id"], winner["driver_id"])
        for race_starts in group_by(classified_starts, race_key).values()
        for loser, winner in permutations(race_starts, 2)
        if winner["place"] < loser["place"]
    )
    losses = Counter(edge[0] for edge in edge_weights.elements())
    wins = Counter(edge[1] for edge in edge_weights.elements())
    drivers = {start["driver_id"] for start in classified_starts}
    scores = {driver: 1 / len(drivers) for driver in drivers}
    for _ in range(20):
        dangling_mass = sum(scores[driver] for driver in drivers if not losses[driver])
        contributions = {driver: dangling_mass / len(drivers) for driver in drivers}
        for (loser, winner), weight in edge_weights.items():
            contributions[winner] += scores[loser] * weight / losses[loser]
        scores = {
            driver: 0.15 / len(drivers) + 0.85 * contributions[driver]
            for driver in drivers
        }
    return [(driver, wins[driver], score) for driver, score in scores.items()]


def driver_pit_factors(data_dir):
    timed_stops = sql_rows(data_dir, "timed_stops")
    valid_stops = [
        stop
        for stop in timed_stops
        if stop["driver_id"] is not None and 0 < (stop["ms"] or 0) < 60_000
    ]
    by_race = group_by(valid_stops, race_key)
    by_driver = group_by(valid_stops, itemgetter("driver_id"))
    factors = dict.fromkeys(by_driver, 1.0)
    for _ in range(10):
        baselines = {
            race: fmean(row["ms"] / factors[row["driver_id"]] for row in rows)
            for race, rows in by_race.items()
        }
        factors = {
            driver: fmean(row["ms"] / baselines[race_key(row)] for row in rows)
            for driver, rows in by_driver.items()
        }
    return [
        (driver, len(by_driver[driver]), factor) for driver, factor in factors.items()
    ]

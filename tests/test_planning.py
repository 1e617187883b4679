"""Site recommendations and distances to care against plain versions, on links made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from trialstar.plans import access, recommendations


def test_recommended_sites_are_the_best_of_all_sites(spark):
    rng = random.Random(5)
    conditions = {(f"s{s}", f"c{min(int(rng.expovariate(0.5)), 8)}") for s in range(200) for _ in range(3)}
    used = {(f"s{s}", f"p{min(int(rng.expovariate(0.03)), 150)}") for s in range(200) for _ in range(rng.choice([0, 2, 60]))}
    active = [f"s{s}" for s in range(0, 200, 2)]
    sites = {f"p{p}" for p in range(150)} - {"p3"}

    of_study = defaultdict(set)
    for study, condition in conditions:
        of_study[study].add(condition)
    experience = Counter((c, p) for study, p in used if p in sites for c in of_study[study])
    expected = set()
    for study in active:
        total = Counter()
        for (condition, site), n in experience.items():
            if condition in of_study[study] and (study, site) not in used:
                total[site] += n
        best = sorted(total.items(), key=lambda t: (-t[1], t[0]))[:10]
        expected |= {(study, rank, site, n) for rank, (site, n) in enumerate(best, 1)}

    named = spark.createDataFrame(sorted(conditions), "study_key string, condition_key string")
    linked = spark.createDataFrame(sorted(used) * 2, "study_key string, site_key string")
    dimension = spark.createDataFrame([(p,) for p in sorted(sites)], "site_key string")
    found = recommendations.recommend_sites(
        spark.createDataFrame([(s,) for s in active], "study_key string"), named, linked,
        recommendations.site_experience(dimension, linked, named))
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_common_conditions_hand_on_only_their_best_sites(spark):
    experience = [(f"c{c}", f"p{p:03}", 1 + (p * 7 + c) % 5) for c in range(4) for p in range(300)]
    sets = {f"s{i}": [f"c{c}" for c in range(4) if (i >> c) & 1] for i in range(1, 16)}
    asked = spark.createDataFrame([(c, 6, s) for s, c in sets.items()], "conditions array<string>, wanted long, first_study string")
    known = spark.createDataFrame(experience, "condition_key string, site_key string, experience long")
    here = recommendations._best_here(known.toArrow(), asked.toArrow())
    assert here.num_rows == 6 * len(sets)

    expected = set()
    for conditions in sets.values():
        total = Counter()
        for condition, site, n in experience:
            total[site] += n * (condition in conditions)
        best = sorted(total.items(), key=lambda t: (-t[1], t[0]))[:6]
        expected |= {(tuple(conditions), site, n, place) for place, (site, n) in enumerate(best, 1)}
    for block_rows, block_sets in ((10_000, 10_000), (250, 4)):
        found = recommendations._best_sites(asked, known, block_rows, block_sets).collect()
        assert {(tuple(r.conditions), r.site_key, r.experience, r.place) for r in found} == expected
        assert len(found) == len(expected)


def test_the_nearest_serving_place_is_found_across_the_date_line_and_the_poles(spark):
    rng = random.Random(7)
    corners = [(90.0, 180.0), (-90.0, -180.0), (89.9, -179.9), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0)]
    at = corners + [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(400)]
    rows = [(f"p{i}", f"c{rng.randrange(4)}", rng.random() < 0.1, lat, lon) for i, (lat, lon) in enumerate(at)]
    rows += [("alone", "never active", False, 10.0, 10.0)]

    def km(a, b):
        lat1, lon1, lat2, lon2 = map(math.radians, (*a[3:], *b[3:]))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    studied = spark.createDataFrame(
        rows, "site_key string, condition_key string, serves boolean, latitude double, longitude double")
    got = {r.site_key: r for r in access.underserved_places(studied).collect()}
    assert len(got) == len(rows)
    for row in rows:
        distances = {b[0]: km(row, b) for b in rows if b[1] == row[1] and b[2]}
        found = got[row[0]]
        if not distances:
            assert (found.distance_km, found.nearest_site_key) == (None, None)
        else:
            assert abs(found.distance_km - min(distances.values())) < 1e-6
            assert abs(distances[found.nearest_site_key] - found.distance_km) < 1e-6

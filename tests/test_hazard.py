"""The design-intensity map against every place compared with every source."""

import numpy as np

from tremor.plans.hazard import design_intensities, hazard_map


def brute_force(points):
    lat, lon = (x.ravel() for x in np.meshgrid(np.arange(-89.75, 90, 0.5), np.arange(-179.75, 180, 0.5), indexing="ij"))
    sources = {}
    for y, x in points:
        cell = min(np.floor((y + 90) / 0.5), 359) * 0.5 - 89.75, (np.floor((x + 180) / 0.5) % 720) * 0.5 - 179.75
        sources[cell] = sources.get(cell, 0) + 1
    near = {}
    for (y, x), n in sources.items():
        a = np.sin(np.radians(lat - y) / 2) ** 2 + np.cos(np.radians(lat)) * np.cos(np.radians(y)) * np.sin(np.radians(lon - x) / 2) ** 2
        distance = 2 * 6371.0 * np.arcsin(np.sqrt(a))
        for k in np.flatnonzero(distance <= 200).tolist():
            near.setdefault((lat[k], lon[k]), []).append((n, distance[k]))
    found = {}
    for place, acting in near.items():
        events = [(1.68 * m - 3.29 - 0.0206 * d, n * (10 ** (3 - m) - 10 ** (2.9 - m))) for n, d in acting for m in np.arange(40, 81) / 10]
        total, best = 0.0, None
        for intensity, yearly in sorted(events, reverse=True):
            total += yearly
            if total >= 1 / 475:
                best = intensity
                break
        found[place] = sum(n for n, _ in acting), round(best, 6)
    return found


def test_map_equals_brute_force_at_the_poles_and_the_date_line(spark):
    points = [(35.1, 139.9)] * 7 + [(36.0, 140.4), (35.1, 141.0), (90.0, 12.0), (88.9, -100.0), (-89.9, 0.0), (10.2, 180.0), (10.3, -179.9), (60.0, 179.6)]
    got = design_intensities(spark.createDataFrame(points, "latitude double, longitude double")).collect()
    assert {(r.latitude, r.longitude): (r.mainshocks, round(r.design_intensity, 6)) for r in got} == brute_force(points)
    assert len(got) == len({(r.latitude, r.longitude) for r in got})


def test_no_mainshocks_give_an_empty_map(spark):
    assert design_intensities(spark.createDataFrame([], "latitude double, longitude double")).isEmpty()


def test_map_is_written_as_a_table(spark, sf001, tmp_path):
    written = hazard_map(spark, sf001, str(tmp_path / "map"))
    assert written.columns == ["latitude", "longitude", "mainshocks", "design_intensity"]
    assert written.count() > 0 and written.where("design_intensity IS NULL").isEmpty()

"""The anonymous release against a plain version."""

from collections import Counter

from chargeline.plans import release
from chargeline.plans.history import current_vehicles
from oracle import rows_of


def test_release_equals_a_plain_version(spark, odd):
    left, expected = [], []
    for r in current_vehicles(spark, odd).collect():
        text = lambda v: None if v is None else str(v).strip(" \t\n\x0b\f\r")
        left.append(((*(t and t.upper() if t != "" else "" for t in (text(r.make), text(r.model))), r.model_year), [text(r[c]) or None for c in release.LOCATION_LEVELS]))
    for level in range(4):
        groups = Counter((d, p[level]) for d, p in left)
        shown = lambda row: row[1][level] is not None and groups[row[0], row[1][level]] >= 3
        expected += [(*d, level + 1, p[level]) for d, p in filter(shown, left)]
        left = [row for row in left if not shown(row)]
    got = release.anonymous_vehicle_release(spark, odd, k=3).collect()
    assert left and expected
    assert rows_of(got) == rows_of(expected)
    assert min(Counter(got).values()) >= 3

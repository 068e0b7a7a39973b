"""Mart diffs against a brute-force multiset comparison in Python."""

from collections import Counter, defaultdict
from datetime import date

from macroseries.operators import marts, profiles
from macroseries.plans import loads
from macroseries.sources import tables
from tests.oracle import data_dir

SCHEMA = "entity string, fecha date, x double, y double"


def _brute(before_rows, after_rows):
    """Per entity: (rows before, rows after, added, removed, changed dates)."""
    b, a = Counter(map(tuple, before_rows)), Counter(map(tuple, after_rows))
    out = defaultdict(lambda: [0, 0, 0, 0, set()])
    for row in set(b) | set(a):
        entry = out[row[0]]
        entry[0] += b[row]
        entry[1] += a[row]
        entry[2] += max(a[row] - b[row], 0)
        entry[3] += max(b[row] - a[row], 0)
        if a[row] != b[row]:
            entry[4].add(row[1])
    return {k: (v[0], v[1], v[2], v[3], len(v[4])) for k, v in out.items() if v[2] + v[3]}


def _got(df):
    return {r.entity: (r.rows_before, r.rows_after, r.added_rows, r.removed_rows, r.changed_dates)
            for r in df.collect()}


def test_table_diff_counts_rows_as_multisets(spark):
    d1, d2, d3 = date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 4)
    before = [("E1", d1, 1.0, None), ("E1", d1, 1.0, None), ("E1", d2, 2.0, 3.0),
              ("E2", d1, 5.0, 5.0), ("E3", d1, None, None), ("E3", d2, 1.0, 1.0)]
    after = [("E1", d1, 1.0, None),                          # one copy fewer
             ("E1", d2, 2.0, 3.5), ("E1", d3, 4.0, 4.0),     # a changed value, a new date
             ("E2", d1, 5.0, 5.0),                           # unchanged: not reported
             ("E3", d1, None, None), ("E3", d2, 1.0, 1.0), ("E3", d2, 1.0, 1.0)]  # one copy more
    got = _got(profiles.table_diff(spark.createDataFrame(before, SCHEMA),
                                   spark.createDataFrame(after, SCHEMA)))
    assert got == _brute(before, after)
    assert got == {"E1": (3, 3, 2, 2, 3), "E3": (2, 3, 1, 0, 1)}


def test_rebuild_diff_equals_marts_rebuilt_with_the_appended_rows(spark):
    folder = data_dir("sf0.001")
    result = loads.mart_rebuild_diff(spark, folder).collect()
    obs = tables.observations(spark, folder)
    appended = loads.append_new_observations(spark, folder)
    grown = obs.unionByName(appended.select(*obs.columns))
    assert result, "the incremental run appends rows, so some mart changes"
    for name, build in marts.MARTS.items():
        expected = _brute(build(obs).collect(), build(grown).collect())
        got = {r.entity: (r.rows_before, r.rows_after, r.added_rows, r.removed_rows, r.changed_dates)
               for r in result if r.mart == name}
        assert got == expected, name

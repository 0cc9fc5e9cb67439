"""Changes between runs of one SQL text, against counting rows in plain loops."""

from __future__ import annotations

from collections import Counter

import pytest

from sqlharbor.plans import result_jobs
from sqlharbor.sources.tables import read_table


def expected(statements, chunks, manifests):
    columns, latest, content = {}, {}, {}
    for m in manifests:
        columns.setdefault(m.statement_id, []).append(m)
    for s, own in columns.items():
        own.sort(key=lambda m: (m.position is None, m.position or 0, m.name))
    for c in chunks:
        key = c.statement_id, c.chunk_index
        if key not in latest or c.fetched_at > latest[key].fetched_at:
            latest[key] = c
    for (s, _), c in latest.items():
        for row in c.data_array or []:
            places = [m.position for m in columns.get(s, [])]
            cells = tuple((row[p] or "") if p is not None and p < len(row) else "" for p in places)
            content.setdefault(s, Counter())[cells] += 1
    runs = sorted({(s.sql_text, s.submitted_at, s.statement_id) for s in statements if s.statement_id in columns})
    for (text, _, old), (again, _, new) in zip(runs, runs[1:]):
        if text == again:
            a, b = content.get(old, Counter()), content.get(new, Counter())
            same = [m.name for m in columns[old]] == [m.name for m in columns[new]]
            yield new, old, same, (b - a).total(), (a - b).total()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_counting(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    tables = (read_table(spark, table_dir, t).collect() for t in ("statements", "result_chunks",
                                                                   "result_manifests"))
    want = Counter(expected(*tables))
    assert want
    assert Counter(map(tuple, result_jobs.rerun_result_changes(spark, table_dir).collect())) == want

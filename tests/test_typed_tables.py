"""Every typed result table reads back with the values of the long cell table."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sqlharbor.plans import result_jobs


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_typed_tables_match_cells(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    listing = result_jobs.typed_result_tables(spark, table_dir,
                                              tempfile.mkdtemp(prefix="sqlharbor-typed-"))
    cells = result_jobs.statement_result_ingest(spark, table_dir,
                                                tempfile.mkdtemp(prefix="sqlharbor-cells-"))
    by_statement = defaultdict(dict)
    per_row = defaultdict(lambda: defaultdict(list))
    for c in cells.collect():
        by_statement[c.statement_id][(c.row_number, c.name, c.position)] = c
        per_row[c.statement_id][c.row_number].append((c.position is None, c.position or 0,
                                                      c.name))
    written = [r for r in listing.collect() if r.path]
    held = {r.statement_id for r in listing.collect() if not r.path}
    assert set(by_statement) <= {r.statement_id for r in written}
    assert not held & set(by_statement)
    for r in written:
        table = pq.read_table(r.path.replace("file:", ""))
        assert table.num_rows == r.rows
        want = by_statement.get(r.statement_id, {})
        assert table.num_rows == len({k[0] for k in want})
        # Output column order: by position, columns without one last by name; a
        # column listed twice in the manifest appears twice.
        order = sorted(next(iter(per_row[r.statement_id].values()), []))
        if want:
            assert table.num_columns == len(order)
        columns = [table.column(j).to_pylist() for j in range(table.num_columns)]
        for key, cell in want.items():
            got = columns[order.index((key[2] is None, key[2] or 0, key[1]))][key[0]]
            if got is None:
                assert (cell.long_value, cell.double_value, cell.boolean_value) == \
                    (None, None, None)
                assert cell.text_value is None or cell.type_name == "NULL"
            elif cell.long_value is not None:
                assert got == cell.long_value
            elif cell.double_value is not None and isinstance(got, Decimal):
                # Exact decimals are rounded to the column's scale.
                half_unit = Decimal(5).scaleb(got.as_tuple().exponent - 1)
                assert abs(got - Decimal(repr(cell.double_value))) <= half_unit * (1 + Decimal(
                    "1e-9")) + abs(got) * Decimal("1e-15")
            elif cell.double_value is not None:
                assert _close(float(got), cell.double_value)
            elif cell.boolean_value is not None:
                assert got == cell.boolean_value
            elif isinstance(got, dt.datetime):
                # The table holds the UTC instant; text without an offset is UTC.
                text = dt.datetime.fromisoformat(cell.text_value.strip())
                if text.tzinfo is None:
                    text = text.replace(tzinfo=dt.timezone.utc)
                assert got == text
            elif isinstance(got, dt.date):
                assert got.isoformat() == cell.text_value.strip()[:10]
            else:
                assert got == cell.text_value

"""Exact DECIMAL decoding checked cell by cell against Python's decimal module."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from sqlharbor.plans import result_jobs
from sqlharbor.sources.tables import read_table

PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def _expected(cell, precision, scale):
    """(value, fits) by the exact rule: round half up at scale, at most precision digits."""
    if cell is None or cell == "":
        return None, None
    text = cell.strip()
    if not PLAIN.match(text):
        return None, False
    with localcontext() as ctx:
        ctx.prec = 200
        q = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        digits = len(str(abs(q).scaleb(scale).to_integral_value()).lstrip("0") or "0")
        if digits > precision or digits > 38:
            return None, False
        return q.quantize(Decimal(1).scaleb(-18)), True


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decimal_cells_match_python_decimal(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    got = Counter((r.statement_id, r.chunk_index, r.row_index, r.position, r.value, r.fits)
                  for r in result_jobs.decimal_exact_decode(spark, table_dir).collect())
    chunks = {}
    for r in sorted(read_table(spark, table_dir, "result_chunks").collect(),
                    key=lambda r: r.fetched_at):
        chunks[r.statement_id, r.chunk_index] = r.data_array or []
    columns = {(m.statement_id, m.position): (m.type_precision, m.type_scale)
               for m in read_table(spark, table_dir, "result_manifests").collect()
               if m.type_name == "DECIMAL" and None not in (m.position, m.type_precision,
                                                            m.type_scale)}
    by_statement = defaultdict(list)
    for (statement, position), declared in columns.items():
        by_statement[statement].append((position, declared))
    want = Counter(
        (statement, chunk, i, position,
         *_expected(row[position] if row and position < len(row) else None, *declared))
        for (statement, chunk), rows in chunks.items() for i, row in enumerate(rows)
        for position, declared in by_statement[statement])
    assert sum(want.values()) > 0
    assert got == want

"""JSON export: one array per result, whole and in order, however many files hold it."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from sqlharbor.plans import result_jobs


def document(path):
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = ""
    for name in parts:
        with open(os.path.join(path, name), encoding="utf-8", newline="") as f:
            text += f.read()
    return text


def plain(value):
    """What a cell must read back as, from its typed columns."""
    _, _, _, kind, number, real, flag, text = value
    if kind in ("ARRAY", "MAP", "STRUCT", "JSON") and text is not None:
        try:
            return json.loads(text, parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            return text
    return next((v for v in (number, real, flag, text) if v is not None), None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_hold_every_row_in_order(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    report = result_jobs.result_json_export(spark, table_dir, tempfile.mkdtemp(prefix="json-")).collect()
    cells = {}
    for r in result_jobs.statement_result_ingest(spark, table_dir).select(
            "statement_id", "row_number", "name", "type_name", "long_value", "double_value",
            "boolean_value", "text_value").collect():
        cells.setdefault(r[0], {}).setdefault(r[1], {})[r[2]] = plain(r)
    assert any(r.rows_written > 0 for r in report)
    for r in report:
        text = document(r.path)
        found = json.loads(text)
        want = [row for _, row in sorted(cells.get(r.statement_id, {}).items())]
        assert text == "[]\n" if not want else text.startswith("[\n    {") and text.endswith("\n    }\n]\n")
        assert len(found) == len(want) == r.rows_written
        assert repr([dict(sorted(x.items())) for x in found]) == repr([dict(sorted(x.items())) for x in want])
        assert all(len(x) == r.columns_written for x in found)

"""Sinks: file layouts and round trips, and client sinks driven with in-process fake clients."""

from __future__ import annotations

import functools
import glob
import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle
from thermocline.sinks import files
from thermocline.schema import LINE_SCHEMA
from thermocline.sources.landing import declare_csv_table
from thermocline.sources.tables import readings

# The fake clients below run inside executor tasks; ship them with the closures.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingClient:
    """A stand-in for a store client: appends every call as a JSON line to a folder."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def _log(self, op, payload):
        with open(self.path, "a") as f:
            f.write(json.dumps([op, payload]) + "\n")

    def hset(self, name, mapping):
        self._log("hset", [name, mapping])

    def bulk(self, actions):
        self._log("bulk", actions)


class RecordingCursor:
    def __init__(self, conn):
        self.conn = conn
        self.rowcount = 0

    def execute(self, sql, params):
        self.conn.log.append([sql, list(params)])
        self.rowcount = 1 if sql.startswith("UPDATE") and params[1] in self.conn.existing else 0


class RecordingConnection:
    """A DB-API stand-in whose table already holds ``existing`` keys."""

    def __init__(self, folder: str, existing: frozenset):
        self.folder, self.existing, self.log = folder, existing, []

    def cursor(self):
        return RecordingCursor(self)

    def commit(self):
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl"), "a") as f:
            for entry in self.log:
                f.write(json.dumps(entry) + "\n")
        self.log = []

    def close(self):
        pass


def _read_log(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p) as f:
            out.extend(json.loads(line) for line in f)
    return out


def open_file_database(path):
    """An embedded database in a file, which one process at a time can open."""
    import duckdb

    return duckdb.connect(path)


def test_declared_table_enforces_its_types(spark, tmp_path):
    lines = [" a ,1, 2.5", "b,2,3,4", ",3,1.0", "x" * 21 + ",4,1.0", 'q"\\,5,1e3', "c,six,1.0"]
    data = spark.createDataFrame([(i, "f", None, x) for i, x in enumerate(lines)], LINE_SCHEMA)
    table = declare_csv_table(spark, data, "declared", str(tmp_path / "declared"))
    assert [r[:4] for r in table.orderBy("line_no").collect()] == [(0, " a ", 1, 2.5), (4, 'q"\\', 5, 1000.0)]
    assert {r.line_no for r in spark.table("declared_rejected").collect()} == {1, 2, 3, 5}
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("declared_") and not t.isTemporary)
    assert dict(row[:2] for row in spark.sql(f"DESCRIBE {name}").collect())["id"] == "varchar(20)"
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|length"):
        spark.sql(f"INSERT INTO {name} VALUES (9, '{'y' * 21}', 1, 1.0)")

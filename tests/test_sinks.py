"""Connector payloads and writers, checked by reading back what was written.

The clients below are stand-ins made up for the tests: each keeps what it
receives in JSON-lines files, one per task, instead of talking to a service.
"""

from __future__ import annotations

import glob
import json
import os
import uuid
from collections import Counter

import pytest

from tideline.plans import sensors


class FileClient:
    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self.fh = open(f"{folder}/{uuid.uuid4().hex}.jsonl", "w", encoding="utf-8")

    def _log(self, kind, *args):
        self.fh.write(json.dumps([kind, *args], ensure_ascii=False) + "\n")

    def send(self, topic, value):
        self._log("send", topic, value)

    def flush(self):
        self.fh.flush()

    def set_many(self, entries):
        for k, v in entries.items():
            self._log("set", k, v)

    def hset_many(self, name, fields):
        for k, v in fields.items():
            self._log("hset", name, k, v)

    def bulk(self, actions):
        self._log("bulk", actions)

    def close(self):
        self.fh.close()


def calls(folder: str) -> list[list]:
    out = []
    for path in glob.glob(f"{folder}/*.jsonl"):
        with open(path, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


@pytest.fixture()
def small(tables_root):
    return f"{tables_root}/odd"


def test_jdbc_append_and_row_writer_receive_every_reading(spark, small):
    expected = Counter(tuple(r) for r in sensors.sensor_jdbc_rows(spark, small).collect())
    assert Counter(tuple(r) for r in sensors.sensor_jdbc_append(spark, small, batch_size=50).collect()) == expected
    assert Counter(tuple(r) for r in sensors.sensor_row_writer(spark, small).collect()) == expected

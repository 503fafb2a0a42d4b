"""Verify that serialized task code loads on executors without pileon installed."""

import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

from pileon.llm import queries
from tests.comparing import data_dir

STANDALONE_LOAD_SCRIPT = """
import pickle, sys
import pyspark.core.broadcast
pyspark.core.broadcast._from_id = lambda number: None
sys.modules["pileon"] = None
while sys.stdin.buffer.peek(1):
    pickle.load(sys.stdin.buffer)
"""


@pytest.mark.parametrize(
    "query",
    [
        queries.phrase_collocations,
        queries.importance_draw,
        queries.quality_verdicts,
        queries.nearest_neighbours,
    ],
)
def test_task_closures_deserialize_without_library_installed(spark, monkeypatch, query):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, value):
        payloads.append(original_dumps(serializer, value))
        return payloads[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
    query(spark, data_dir("sf0.001"))
    assert payloads
    subprocess.run(
        [sys.executable, "-c", STANDALONE_LOAD_SCRIPT],
        input=b"".join(payloads),
        check=True,
    )

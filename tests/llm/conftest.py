import pickle
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer

from clickloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from clickloom.llm.tokens import vocabulary_path

STANDALONE_UNPICKLE_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast

sys.modules["clickloom"] = None
broadcast._from_id = lambda number: None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="module", autouse=True)
def executors_need_no_installation():
    """Check that every function a test module sends to executors unpickles without clickloom."""
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, task):
        pickled_tasks.append(pickled := original_dumps(serializer, task))
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
        yield
    command = [sys.executable, "-c", STANDALONE_UNPICKLE_SCRIPT]
    subprocess.run(command, input=pickle.dumps(pickled_tasks), check=True)


@pytest.fixture(scope="session")
def corpus(tiny_dir) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs from the smallest dataset."""
    rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.fixture(scope="session", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def vocabulary(request) -> str:
    return vocabulary_path(request.param)

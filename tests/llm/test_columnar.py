import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import columnar
from clickloom.llm.corpus import SHUFFLE_CLEANUP_CONF, workspace
from clickloom.sources import storage


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varint_round_trip(rows):
    counts = np.array(sum(rows, []), np.int64)
    encoded = columnar.encode_varints(
        counts, columnar.lengths_to_offsets([len(row) for row in rows])
    )
    assert [
        columnar.decode_varints(encoded[n : n + 1]).tolist() for n in range(len(rows))
    ] == rows


@settings(deadline=None)
@given(st.lists(st.lists(st.none() | st.binary(max_size=150), max_size=6), max_size=6))
def test_rebatch_preserves_rows_and_limits_batch_size(batch_values):
    batches = [
        pa.record_batch({"value": pa.array(values, pa.binary())})
        for values in batch_values
    ]
    rebatched = [batch["value"] for batch in columnar.rebatch(batches, "value", 100)]
    assert [value for batch in rebatched for value in batch.to_pylist()] == sum(
        batch_values, []
    )
    assert all(
        len(batch) == 1 or 0 < columnar.estimate_row_bytes(batch).sum() <= 100
        for batch in rebatched
    )


def test_workspace_deletes_files_and_restores_conf_on_exit(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with workspace(spark, "trial") as store:
        file, *_ = store(spark.range(5).repartition(2)).inputFiles()
        assert storage.find(spark, file)
    assert (
        not storage.find(spark, file)
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value
    )

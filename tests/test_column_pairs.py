from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from clickloom.operators import column_pairs, packets
from clickloom.operators.joins import BROADCAST_CONFIG_KEY
from clickloom.profiling.association import cramers_v
from clickloom.sources.tables import create_small_table
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def several_chunks_per_task(configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(column_pairs, "CHUNK_BYTES", 400)
    monkeypatch.setattr(column_pairs, "BUCKET_ROWS", 100)


def test_pair_counts_match_brute_force(spark):
    rng = np.random.default_rng(0)
    records = [
        (rng.integers(2), *rng.choice([None, -1, 0, 5, 2**62], 3), None)
        for _ in range(600)
    ]
    df = create_small_table(
        spark, records, "label INT, w BIGINT, x BIGINT, y BIGINT, z BIGINT"
    )
    counts, clicks = Counter(), Counter()
    for label, *levels in records:
        for (a, first), (b, second) in combinations(enumerate(levels), 2):
            if None not in (first, second):
                counts[a, b, first, second] += 1
                clicks[a, b, first, second] += label
    actual = column_pairs.pair_counts(df, list("wxyz"), "label").collect()
    assert {row[:4]: row[4:] for row in actual} == {
        k: (n, clicks[k]) for k, n in counts.items()
    }


def test_pair_moments_ignore_outliers_in_incomplete_rows(spark):
    rng = np.random.default_rng(1)
    x = np.sort(rng.normal(size=600))
    y = rng.normal(size=600)
    records = [*zip(x, y), (1e30, None), (1e30, np.nan), (np.inf, 1e30)]
    df = create_small_table(spark, records, "x DOUBLE, y DOUBLE")
    [actual] = column_pairs.pair_moments(
        df, ["x", "y", "NULL"], [(0, 2), (0, 1)]
    ).collect()
    (xx, xy), (_, yy) = np.cov(x, y) * 599
    assert actual == pytest.approx((1, 600, xx, yy, xy, True))


def test_bucketed_cramers_v_matches_full_contingency_table(spark):
    rng = np.random.default_rng(2)
    records = [
        [
            None if rng.random() < 0.1 else str(value)
            for value in (x, x % 3, rng.zipf(1.3))
        ]
        for x in rng.zipf(1.5, 600)
    ]
    df = create_small_table(spark, records, "x STRING, y STRING, z STRING")
    pdf = df.toPandas()
    for first, second, *actual in cramers_v(df, df.columns).collect():
        observed = pd.crosstab(pdf[first], pdf[second]).to_numpy()
        n, (r, k) = observed.sum(), observed.shape
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
        chi_squared = ((observed - expected) ** 2 / expected).sum()
        corrected_phi_squared = max(0, chi_squared / n - (r - 1) * (k - 1) / (n - 1))
        corrected_levels = min(count - (count - 1) ** 2 / (n - 1) for count in (r, k))
        assert actual == pytest.approx(
            [n, r, k, np.sqrt(corrected_phi_squared / (corrected_levels - 1))]
        )


def test_packets_round_trip_int64_arrays():
    arrays = [[], [0, 0], [-(2**63), -1, 2**63 - 1], [5, 300, 2**40], [70_000, -3, 1]]
    packet = packets.pack([np.array(values, np.int64) for values in arrays])
    assert [values.tolist() for values in packets.unpack(packet)] == arrays


def test_shuffle_payload_is_under_five_bytes_per_cell(monkeypatch):
    monkeypatch.setattr(column_pairs, "BUCKET_ROWS", 5000)
    levels = np.random.default_rng(3).integers([3000, 200], size=(20_000, 2))
    columns = [
        [
            f"{level},{total},{total}"
            for level, total in zip(values, np.bincount(values)[values])
        ]
        for values in levels.T
    ]
    [shuffle_batch] = column_pairs._partition_cells(
        5, [pa.record_batch(columns, ["x", "y"])]
    )
    assert shuffle_batch.nbytes < 5 * len(np.unique(levels, axis=0))


def test_cramers_v_is_unchanged_when_totals_use_shuffle_join(spark, configure):
    records = np.random.default_rng(4).zipf(1.4, (400, 2)).astype(str).tolist()
    df = create_small_table(spark, records, "x STRING, y STRING")
    [expected] = cramers_v(df, df.columns).collect()
    configure({BROADCAST_CONFIG_KEY: 600})
    [actual] = cramers_v(df, df.columns).collect()
    assert actual[2:] == pytest.approx(expected[2:])


def test_encoded_chunks_do_not_retain_source_batches(monkeypatch):
    monkeypatch.setattr(column_pairs, "CHUNK_BYTES", 4 << 20)
    batch = pa.record_batch([[f"{n:0200}" for n in range(1000)]], ["x"])
    baseline_bytes = pa.total_allocated_bytes()
    row_count = 0
    for [column] in column_pairs._dictionary_encode_chunks([batch] * 50):
        assert pa.total_allocated_bytes() - baseline_bytes < 2 << 20
        row_count += len(column)
    assert row_count == 50_000


def test_frequent_cells_are_aggregated_per_bucket(spark):
    records = [(n % 2, n % 7, n % 11) for n in range(600)]
    df = create_small_table(spark, records, "label INT, x BIGINT, y BIGINT")
    assert "HashAggregate" not in physical_plan(
        column_pairs.pair_counts(df, ["x", "y"])
    )
    counts = Counter(record[1:] for record in records)
    actual = column_pairs.pair_counts(df, ["x", "y"], "label", min_count=8).collect()
    assert sorted(row[2:5] for row in actual) == sorted(
        (*cell, count) for cell, count in counts.items() if count >= 8
    )

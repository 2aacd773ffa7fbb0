from types import SimpleNamespace

import pytest

from clickloom.errors import ClickloomError, InvalidInputError, MissingInputError
from clickloom.layout import Layout
from clickloom.sources import outputs, storage
from clickloom.sources.tables import read_parquet


def make_stub_session(master, configured_dir=None):
    """Return a stub SparkSession whose context has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_SETTING: configured_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        storage.get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(ClickloomError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_stub_session("yarn"))


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    existing_checkpoints = set(storage.find(spark, f"{checkpoint_dir}/*/rdd-*"))
    materialized_df = storage.materialize(spark.range(10))
    assert set(storage.find(spark, f"{checkpoint_dir}/*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 10
    assert storage.new_scratch_path(spark, "trial").startswith(checkpoint_dir)


def test_only_successful_rerun_replaces_output(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not the job's")
    with pytest.raises(MissingInputError):
        outputs.read_output(spark, output_dir, "numbers")
    outputs.publish_table(spark.range(3), "numbers", output_dir)
    outputs.publish_table(spark.range(5), "numbers", output_dir)
    with pytest.raises(RuntimeError), outputs.publish(spark, output_dir) as staging_dir:
        outputs.save_table(spark.range(9), f"{staging_dir}/numbers")
        raise RuntimeError("stopped halfway")
    assert outputs.read_output(spark, output_dir, "numbers").count() == 5
    assert (tmp_path / "notes.txt").exists()


def test_write_bytes_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "file")
    storage.write_bytes(spark, path, bytes(range(256)))
    with pytest.raises(FileExistsError):
        storage.write_bytes(spark, path, b"other")
    assert storage.read_bytes(spark, path) == bytes(range(256))


def test_read_parquet_rejects_missing_schema_columns(spark, tmp_path):
    path = str(tmp_path / "two words")
    spark.range(3).write.parquet(path)
    assert read_parquet(spark, path, "ID BIGINT", spread=True).count() == 3
    with pytest.raises(InvalidInputError, match="lacks the columns label"):
        read_parquet(spark, path, "id BIGINT, label INT")


@pytest.mark.parametrize("numeric", [("a b",), ("label",), ("Site",), ()])
def test_layout_rejects_invalid_column_names(numeric):
    with pytest.raises(ValueError):
        Layout(numeric, ("site",))

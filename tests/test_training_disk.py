"""Disk usage and temporary file cleanup during training."""

from pathlib import Path
from urllib.parse import urlparse

from moodmill import Descent, Recipe
from moodmill.session import MAX_BROADCAST_WEIGHTS
from moodmill.training.blocks import Blocks
from moodmill.training.fitting import TrainingTask, fit_model
from moodmill.workspace import get_shared_folder
from tests.support import to_sorted_rows, settings


def list_stored_files(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).rglob("part-*"))


def test_block_files_are_compressed_and_deleted_on_close(spark):
    cells_expr = (
        "transform(sequence(0, 19), i -> (i AS idx, 1 / (1 + id % 7) AS val)) AS cells"
    )
    df = spark.range(20_000).selectExpr("0 AS part", "int(id % 3) AS label", cells_expr)
    baseline = list_stored_files(spark)
    with Blocks(df, 3):
        n_bytes = sum(
            path.stat().st_size for path in list_stored_files(spark) - baseline
        )
    assert 0 < n_bytes < 4 * 20 * 20_000 and not list_stored_files(spark) - baseline


def test_sharded_model_files_do_not_accumulate_across_epochs(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(folder) for folder in disk_manager.localDirsString()]

    def list_disk_artifacts() -> set:
        shuffle_files = (
            path for folder in local_dirs for path in folder.glob("*/shuffle_*.data")
        )
        vector_dirs = {path.parent for path in list_stored_files(spark)}
        return vector_dirs | {path.name.split("_")[1] for path in shuffle_files}

    baseline = list_disk_artifacts()
    artifact_counts = []
    weight_dfs = []

    def record_epoch(fit):
        artifact_counts.append(len(list_disk_artifacts() - baseline))
        if not weight_dfs:
            weight_dfs.append(fit.weights.frame())

    cells_expr = "array((id % 5 AS idx, 1D AS val)) AS cells"
    df = spark.range(60).selectExpr("id AS doc_id", "int(id % 3) AS label", cells_expr)
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 0}):
        fit_model(TrainingTask(df, Recipe(Descent(epochs=6)), on_epoch=record_epoch))
    assert artifact_counts[-1] <= artifact_counts[1] + 3
    assert len(to_sorted_rows(weight_dfs[0])) == 6

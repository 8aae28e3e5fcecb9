from functools import partial

import pytest

from matchlake.scratch import materialize, scratch_scope, shared_folder, work_folder
from matchlake.session import run_concurrently
from matchlake.storage.folders import Folder


def test_work_folders_are_unique_paths_under_checkpoint_dir(spark):
    scratch_root = shared_folder(spark)
    assert work_folder(spark, "x").startswith(scratch_root) and work_folder(
        spark, "x"
    ) != work_folder(spark, "x")
    assert scratch_root == (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_cleans_up_only_its_own_files_on_failure(spark):
    unscoped_df = materialize(spark.range(3))
    with pytest.raises(RuntimeError), scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, dict.fromkeys("ab", partial(materialize, spark.range(2)))
        )
        scratch_files = [path for df in scoped_dfs.values() for path in df.inputFiles()]
        assert scratch_files and all(
            Folder(spark, path).exists() for path in scratch_files
        )
        raise RuntimeError
    assert not any(Folder(spark, path).exists() for path in scratch_files)
    assert unscoped_df.count() == 3

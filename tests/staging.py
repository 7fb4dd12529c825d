"""Stage a table as a folder of files in order, so a stream reads it over several micro-batches."""

from __future__ import annotations

import glob
import os
import shutil


def split_in_order(spark, df, folder: str, files: int, order: str) -> list[str]:
    """Write ``df`` as ``files`` Parquet files holding consecutive ranges of ``order``.

    Returns the files in order; they are kept out of any watched folder until released.
    """
    staging = folder + "-staging"
    df.repartitionByRange(files, order).sortWithinPartitions(order).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


def release(paths: list[str], watched: str, start_index: int = 0) -> None:
    """Copy files into the watched folder with increasing modification times."""
    os.makedirs(watched, exist_ok=True)
    for i, path in enumerate(paths):
        target = os.path.join(watched, f"part-{start_index + i:05d}.parquet")
        shutil.copyfile(path, target)
        stamp = 1_700_000_000 + start_index + i
        os.utime(target, (stamp, stamp))

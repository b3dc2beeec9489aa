"""Merging the small files that many appends leave in the months of a lake table.

Only months that hold more files than their size calls for are read and written again, all in one load
that takes the place of the earlier ones.  Readers see either the old files or the new ones, and a
compaction that stops midway changes nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stratum.catalog import MONTH_KEY
from stratum.sources.lake import NO_MONTH, NULL_MONTH, fs_path, in_months, is_visible, live_folders, read_table, ready_loads, replace_months

TARGET_BYTES = 128 << 20


@dataclass
class MonthFiles:
    """The data files that a reader of a month opens."""

    month: str | None
    sizes: list[int] = field(default_factory=list)
    #: All lie in one load that already took the place of earlier ones.
    merged: bool = True

    def wanted(self, target_bytes: int) -> int:
        return max(1, math.ceil(sum(self.sizes) / target_bytes))


def month_files(spark: SparkSession, path: str) -> dict[str, MonthFiles]:
    """Files of each month folder, from a listing of the folders that readers open."""
    replaced = {number: months for number, _, months in ready_loads(spark, path)}
    found: dict[str, MonthFiles] = {}
    for load, months in live_folders(spark, path).items():
        for name in months:
            month = name.split("=", 1)[1]
            if month == NO_MONTH:
                continue
            files = found.get(name)
            if files is None:
                files = found[name] = MonthFiles(None if month == NULL_MONTH else month)
                files.merged = name in replaced[int(load.rsplit("=", 1)[1])]
            else:
                files.merged = False
            fs, folder = fs_path(spark, f"{load}/{name}")
            files.sizes += [st.getLen() for st in fs.listStatus(folder) if is_visible(st.getPath().getName())]
    return found


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> list[str | None]:
    """Rewrite months in files of about ``target_bytes``; returns the months that needed it.

    Rows stay the same, and a month below the target ends as one file.  A second call finds
    nothing to do until rows are added.
    """
    crowded = [f for f in month_files(spark, path).values() if len(f.sizes) > f.wanted(target_bytes) and not f.merged]
    months = [f.month for f in crowded]
    if months:
        rows = read_table(spark, path).where(in_months(months))
        # Rows of a large month are dealt over as many tasks as it gets files.
        shares = F.create_map(*[F.lit(x) for f in crowded for x in (f.month or "", f.wanted(target_bytes))])
        share = F.pmod(F.xxhash64(*rows.columns), shares[F.coalesce(MONTH_KEY, F.lit(""))])
        files = sum(f.wanted(target_bytes) for f in crowded)
        replace_months(rows.repartitionByRange(files, MONTH_KEY, share), path, months, rebalance=False)
    return months

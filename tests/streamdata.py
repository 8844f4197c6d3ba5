"""Tiny made-up log streams, one Parquet file per micro-batch."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta, timezone

from daybook.sources.tables import LOG_RECORD_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Ingest time far after every event, so event times are never capped.
INGEST = datetime(2030, 1, 1, tzinfo=timezone.utc)


def entry_json(mid: str, hours: float, uid: str | None = None) -> str:
    ts = int((T0 + timedelta(hours=hours)).timestamp() * 1000)
    common = f'"mid":"{mid}"' + (f',"uid":"{uid}"' if uid else "")
    return f'{{"common":{{{common}}},"page":{{}},"ts":{ts}}}'


def write_batches(spark, folder: str, batches: list[list[str]], start_offset: int = 0) -> None:
    """Write each batch of JSON texts as its own file, in order of modification time."""
    offset = start_offset
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        rows = []
        for value in batch:
            rows.append((value, "ODS_BASE_LOG", 0, offset, INGEST + timedelta(seconds=offset)))
            offset += 1
        part = os.path.join(folder, f"_tmp{i}")
        spark.createDataFrame(rows, LOG_RECORD_SCHEMA).coalesce(1).write.parquet(part)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        target = os.path.join(folder, f"batch{i:03d}.parquet")
        os.rename(os.path.join(part, name), target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def copy_file(folder: str, name: str) -> None:
    """Land a file again, after all others."""
    last = max(os.stat(os.path.join(folder, f)).st_mtime for f in os.listdir(folder) if f.endswith(".parquet"))
    target = shutil.copy(os.path.join(folder, name), os.path.join(folder, f"again{last:.0f}.parquet"))
    os.utime(target, (last + 10, last + 10))


# [a@1, b@2] [a@23, c@5] [a@25, z@100] [y@101] [x@102] [late@3, a@4]
SCENARIO_X = [["a@1", "b@2"], ["a@23", "c@5"], ["a@25", "z@100"], ["y@101"], ["x@102"], ["late@3", "a@4"]]


def as_json(batches: list[list[str]]) -> list[list[str]]:
    out = []
    for batch in batches:
        out.append([entry_json(tok.split("@")[0], float(tok.split("@")[1])) for tok in batch])
    return out

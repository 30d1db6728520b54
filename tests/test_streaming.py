"""Streaming jobs over several micro-batches with a restart equal the batch reports.

The test builds source folders from the smallest tables: rows in arrival
order split into part files, plus a late file repeating rows of the first
one. A first run sees only part of the files; the rest arrive before a
second run that resumes from the same checkpoint.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from conftest import data_root
from levelscope.plans import balances, churn, gameplay, jobs
from levelscope.operators import items
from levelscope.sources.tables import Tables
from levelscope.streaming.balances import run_balance_stream
from levelscope.streaming.churn import run_churn_stream
from levelscope.streaming.gameplay import run_gameplay_stream
from levelscope.streaming.sources import stream_table
from oracle import _row_norm

SOURCE = data_root() / "sf0.001"


def split_table(name: str, order_col: str | None, parts: int) -> tuple[Path, list]:
    """Writes the table's rows as ``parts`` files plus one file of repeated rows; returns folder and files."""
    table = pq.read_table(SOURCE / f"{name}.parquet")
    if order_col:
        table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    root = Path(tempfile.mkdtemp(prefix="levelscope-stream-"))
    folder = root / f"{name}.parquet"
    folder.mkdir()
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    chunks.append(chunks[0].slice(0, max(1, chunks[0].num_rows // 3)))
    return root, chunks


def write_part(root: Path, name: str, index: int, chunk) -> None:
    pq.write_table(chunk, root / f"{name}.parquet" / f"part-{index:03d}.parquet")


def multiset(df):
    return sorted(map(_row_norm, df.collect()), key=repr)


def test_churn_stream_with_restart(spark, tmp_path):
    root, chunks = split_table("rounds", "received_dttm", 3)
    t = Tables(spark, str(SOURCE))
    day = jobs.default_process_date(t)
    name, path, ck = "churn_stream_test", str(tmp_path / "churn"), str(tmp_path / "ck")
    write_part(root, "rounds", 0, chunks[0])
    write_part(root, "rounds", 1, chunks[1])
    run_churn_stream(spark, stream_table(spark, str(root), "rounds", 1), t.levels, day, name, path, ck)
    write_part(root, "rounds", 2, chunks[2])
    write_part(root, "rounds", 3, chunks[3])
    run_churn_stream(spark, stream_table(spark, str(root), "rounds", 1), t.levels, day, name, path, ck)
    expected = churn.churn_d7_report(t.rounds, t.levels, day)
    assert multiset(spark.table(name).select(*churn.REPORT_COLUMNS)) == multiset(expected)


def test_balance_stream_with_restart(spark, tmp_path):
    root, chunks = split_table("account_activity", None, 3)
    t = Tables(spark, str(SOURCE))
    today = jobs.default_today(t)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    write_part(root, "account_activity", 0, chunks[0])
    run_balance_stream(spark, stream_table(spark, str(root), "account_activity", 1), t.blacklist, today, sink, ck)
    for i in (1, 2, 3):
        write_part(root, "account_activity", i, chunks[i])
    run_balance_stream(spark, stream_table(spark, str(root), "account_activity", 1), t.blacklist, today, sink, ck)
    expected = balances.balance_report(t.account_activity, t.blacklist, today)
    assert multiset(spark.read.parquet(sink).select(*balances.REPORT_COLUMNS)) == multiset(expected)


def test_gameplay_stream_with_restart(spark, tmp_path):
    r_root, r_chunks = split_table("rounds", "received_dttm", 2)
    a_root, a_chunks = split_table("game_activity", "received_dttm", 2)
    for name in ("games", "resources", "levels"):
        (r_root / f"{name}.parquet").write_bytes((SOURCE / f"{name}.parquet").read_bytes())
    (r_root / "game_activity.parquet").mkdir()
    t = Tables(spark, str(SOURCE))
    apps, catalog = items.game_scope(t.games), items.catalog_from_resources(t.resources)
    name, path = "gameplay_stream_test", str(tmp_path / "report")
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")

    def run():
        run_gameplay_stream(spark, stream_table(spark, str(r_root), "rounds", 1),
                            stream_table(spark, str(r_root), "game_activity", 1), apps, t.levels, catalog,
                            name, path, landing, ck)

    write_part(r_root, "rounds", 0, r_chunks[0])
    write_part(r_root, "game_activity", 0, a_chunks[0])
    run()
    write_part(r_root, "rounds", 1, r_chunks[1])
    write_part(r_root, "rounds", 2, r_chunks[2])
    write_part(r_root, "game_activity", 1, a_chunks[1])
    write_part(r_root, "game_activity", 2, a_chunks[2])
    run()
    lo, hi = jobs.oldest_round_date(t), jobs.newest_round_date(t)
    expected = gameplay.gameplay_report(t.rounds, t.game_activity, apps, t.levels, catalog, lo, hi)
    assert multiset(spark.table(name).select(*gameplay.REPORT_COLUMNS)) == multiset(expected)

"""Streaming jobs against their batch equivalents, across a stop and a restart."""

import os

import pyarrow.parquet as pq
import pytest


def split_table(src: str, folder: str, name: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files of consecutive rows; returns their paths (not yet visible)."""
    table = pq.read_table(src).sort_by("line_no" if "line_no" in pq.read_schema(src).names else "request_id")
    step = -(-table.num_rows // parts)
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    staged = []
    for i in range(parts):
        path = f"{folder}/stage-{name}-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def publish(staged: list[str], folder: str, name: str) -> None:
    for path in staged:
        os.link(path, f"{folder}/{name}.parquet/{os.path.basename(path)}")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def rating_source(tmp_path, data_root):
    folder = str(tmp_path / "in")
    staged = split_table(f"{data_root}/sf0.001/rating_lines.parquet", folder, "rating_lines", 4)
    return folder, staged


def test_batch_merge_of_new_lines(spark, tmp_path, data_root):
    from tessera.plans import ratings as rp

    src = f"{data_root}/sf0.001/rating_lines.parquet"
    table = pq.read_table(src).sort_by("line_no")
    half = table.num_rows // 2
    early, full = str(tmp_path / "early"), str(tmp_path / "full")
    os.makedirs(early)
    os.makedirs(full)
    pq.write_table(table.slice(0, half), f"{early}/rating_lines.parquet")
    pq.write_table(table, f"{full}/rating_lines.parquet")
    store = str(tmp_path / "store")
    # The first run stops before it is recorded, and more lines arrive before it is repeated.
    rp.merge_new_rating_lines(spark, early, store)
    os.rename(f"{store}/_runs", f"{store}/lost")
    got = rp.merge_new_rating_lines(spark, full, store)
    again = rp.merge_new_rating_lines(spark, full, store)  # nothing new arrived
    want = rp.current_ratings(spark, full)
    assert rows(got) == rows(want)
    assert rows(again) == rows(want)

"""Streams equal their batch counterparts over several micro-batches and a restart."""

import datetime as dt
import os
import pathlib

import pyarrow.parquet as pq
import pytest

from aerocast.operators.cache import cache_replay
from aerocast.plans import forecasting, streams
from aerocast.sources.tables import Tables


def split_table(src: str, folder: pathlib.Path, parts: int) -> list[pathlib.Path]:
    """Copy a table into ``parts`` files in its stored order, with increasing modification times."""
    import pyarrow as pa

    folder.mkdir(parents=True, exist_ok=True)
    table = pq.read_table(src)
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type) and field.type.tz is None:
            table = table.set_column(i, field.name, table.column(i).cast(pa.timestamp("us", tz="UTC")))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def stage(paths, dest: pathlib.Path, which):
    dest.mkdir(parents=True, exist_ok=True)
    for i in which:
        target = dest / paths[i].name
        target.write_bytes(paths[i].read_bytes())
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def bag(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def collect(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


@pytest.fixture()
def work(tmp_path):
    return tmp_path


def test_publish_does_not_repeat_after_restart(spark, sf0001, work):
    staged = str(work / "responses")
    streams.responses(spark, sf0001).write.parquet(staged)
    sink, ckpt = str(work / "sink"), str(work / "ckpt")
    streams.publish_job(spark, staged, sink, ckpt)
    streams.publish_job(spark, staged, sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == out.select("request_id").distinct().count() == spark.read.parquet(staged).count()
    row = out.first()
    import json

    body = json.loads(row.value)
    assert set(body) == {"request_time", "status", "predictions", "exp_traffic"}
    assert len(body["predictions"]) == 98


def test_forecast_stage_reads_the_documents_the_fetch_stage_lands(spark, sf0001, work):
    tables = Tables(spark, sf0001)
    landed = str(work / "landed")
    streams.ingest_job(spark, sf0001, tables, landed, str(work / "ckpt_ingest"))
    out = str(work / "out")
    streams.forecast_job(spark, sf0001, tables, out, str(work / "ckpt_forecast"), raw_root=landed)
    got = spark.read.parquet(f"{out}/predictions").drop("batch", "request_date")
    great = spark.read.parquet(f"{landed}/acks").filter("status = 'GREAT'").select("request_id")
    acked = streams.decode_messages(tables.status_messages).filter("topic = 'data_status' AND accepted").select("request_id")
    want = (
        forecasting.computed_forecasts(spark, sf0001)
        .join(acked, "request_id", "left_semi")
        .join(great, "request_id", "left_semi")
        .select(*got.columns)
    )
    assert got.count() > 0
    assert bag(got) == bag(want)

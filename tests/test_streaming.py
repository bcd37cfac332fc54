"""Streaming jobs: stop, restart from the checkpoint, and compare with batch."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.models import fit_ridge
from tarmac.plans.flights import model_table, with_split
from tarmac.sources.tables import stream_table
from tarmac.streaming import flights as SF


@pytest.fixture()
def delivery_dirs(spark, data_root, scratch):
    """The small record table cut into three delivery files, plus an empty landing folder."""
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_records.parquet"))
    parts = os.path.join(scratch, "parts")
    raw.repartition(3, "ingest_file").write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return raw, parts, files, landing


def _land(parts, landing, files):
    for f in files:
        shutil.copy(os.path.join(parts, f), os.path.join(landing, f))


def _source(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_clean_stream_resumes_without_loss_or_repeats(spark, delivery_dirs, scratch):
    raw, parts, files, landing = delivery_dirs
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(parts, landing, files[:1])
    SF.append_to_table(SF.clean_stream(_source(spark, landing, raw.schema)), out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    # Restart after more deliveries arrive; the first file must not be cleaned twice.
    _land(parts, landing, files[1:])
    SF.append_to_table(SF.clean_stream(_source(spark, landing, raw.schema)), out, ckpt).awaitTermination()
    # A restart with nothing new writes nothing.
    SF.append_to_table(SF.clean_stream(_source(spark, landing, raw.schema)), out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = clean_flights(raw)
    assert 0 < first < streamed.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_holdout_metrics_stream_equals_batch(spark, delivery_dirs, scratch):
    from tarmac.operators import metrics as M

    raw, parts, files, landing = delivery_dirs
    table, features = model_table(clean_flights(raw), S.ARR_DELAY)
    split = with_split(table)
    model = fit_ridge(split.where("is_training"), features.kept)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt2")
    for chunk in (files[:2], files[2:]):
        _land(parts, landing, chunk)
        stream = SF.holdout_state_stream(_source(spark, landing, raw.schema), features, model)
        SF.snapshot_state(stream, state, ckpt).awaitTermination()
    got = SF.metrics_from_state(spark, state).first()
    test = split.where("NOT is_training").select("label", model.prediction().alias("prediction"))
    want = test.agg(F.count(F.lit(1)).alias("n"), M.rmse().alias("rmse")).first()
    assert got.test_rows == want.n
    assert got.test_rmse == pytest.approx(want.rmse, rel=1e-9)
    assert got.roc_auc == pytest.approx(M.roc_auc(test), abs=1e-12)


def test_table_stream_reads_named_file(spark, small_dir):
    stream = stream_table(spark, small_dir, "flight_records")
    assert stream.isStreaming and "row_id" in stream.columns


def test_job_reads_part_files_and_goes_on(spark, delivery_dirs, scratch):
    from tarmac.streaming.jobs import stream_clean_flights

    raw, parts, files, _ = delivery_dirs
    table, folder = os.path.join(scratch, "data", "flight_records.parquet"), os.path.join(scratch, "job")
    os.makedirs(table)
    _land(parts, table, files[:2])
    first = stream_clean_flights(spark, os.path.dirname(table), folder).count()
    _land(parts, table, files[2:])
    streamed, batch = stream_clean_flights(spark, os.path.dirname(table), folder), clean_flights(raw)
    assert 0 < first < streamed.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert stream_clean_flights(spark, os.path.dirname(table), folder).count() == batch.count()


def test_waiting_files_make_one_batch(spark, small_dir, scratch):
    from tarmac.streaming.jobs import stream_clean_flights

    raw = spark.read.parquet(os.path.join(small_dir, "flight_records.parquet"))
    raw.repartition(20).write.parquet(os.path.join(scratch, "flight_records.parquet"))
    streamed = stream_clean_flights(spark, scratch, os.path.join(scratch, "job"))
    assert streamed.count() == clean_flights(raw).count()
    assert [f for f in os.listdir(os.path.join(scratch, "job", "checkpoint", "commits")) if f.isdigit()] == ["0"]

"""The live punctuality board against a plain count, and across restarts."""

import os

from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators.revisions import latest_per_key
from tarmac.sources.tables import read_table
from tarmac.streaming.board import BOARD_KEY, live_punctuality_board


def number(text):
    try:
        return int(float(text)) if text and text != "NA" else None
    except ValueError:
        return None


def plain_board(records):
    board = {}
    for r in latest_per_key(records, S.FLIGHT_KEY, [S.INGESTED_AT, S.ROW_ID]).collect():
        cancelled, delay = number(r.Cancelled), number(r.ArrDelay)
        row = board.setdefault(tuple(r[c] for c in BOARD_KEY), [0, 0, []])
        row[0] += 1
        row[1] += bool(cancelled)
        if cancelled == 0 and delay is not None:
            row[2].append(delay)
    return {k: (n, c, len(d), sum(x > 0 for x in d), round(sum(d) / len(d), 9) if d else None) for k, (n, c, d) in board.items()}


def shown(board):
    return {tuple(r[:3]): (*r[4:8], None if r.mean_delay is None else round(r.mean_delay, 9)) for r in board.collect()}


def test_board_corrects_itself_across_restarts(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    records = read_table(spark, source, "flight_records")
    read_table(spark, source, "carrier_codes").write.parquet(os.path.join(scratch, "carrier_codes.parquet"))
    table, folder = os.path.join(scratch, "flight_records.parquet"), os.path.join(scratch, "board")
    late_first = [F.col("row_id") % 2 == 0, F.col("row_id") % 2 == 1]  # older versions may come after newer ones
    for part in late_first:
        records.where(part).write.mode("append").parquet(table)
        board = live_punctuality_board(spark, scratch, folder)
    want = plain_board(records)
    assert shown(board) == want and board.count() == len(want)
    names = {r.Code: r.Description for r in read_table(spark, source, "carrier_codes").collect()}
    assert all(r.carrier_name == names.get(r.UniqueCarrier) for r in board.collect())
    assert shown(live_punctuality_board(spark, source)) == want
    assert shown(live_punctuality_board(spark, scratch, folder)) == want

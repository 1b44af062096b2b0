"""Streaming jobs: final state equals the batch answer; a restart neither loses nor double counts."""

import datetime as dt
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.functions.admission import ADMITTED, LEVEL, REFUSED, admit_frame, fold
from tradeflow.sources.tables import SCHEMAS
from tradeflow.streaming import jobs
from tradeflow.streaming.runner import run_to_end, table_stream
from tests.oracle import assert_matches_sql

SQL_CASES = {
    "stream_stock_levels": (jobs.stream_stock_levels, jobs.STREAM_STOCK_LEVELS_SQL),
    "stream_order_totals": (jobs.stream_order_totals, jobs.STREAM_ORDER_TOTALS_SQL),
    "stream_audit_counts": (jobs.stream_audit_counts, jobs.STREAM_AUDIT_COUNTS_SQL),
    "stream_audit_dedup": (jobs.stream_audit_dedup, jobs.STREAM_AUDIT_DEDUP_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_final_state_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = SQL_CASES[name]
    assert_matches_sql(job(spark, folder), sql, folder)


def brute_force_admission(ledger: pd.DataFrame, products: pd.DataFrame) -> dict:
    """A plain replay of the rule, row by row in arrival order, written independently of the library."""
    opening = {int(p): (None if pd.isna(q) else int(q))
               for p, q in zip(products["product_id"], products["stock_quantity"])}
    level, admitted, refused = {}, {}, {}
    for row in ledger.dropna(subset=["product_id"]).sort_values("stock_txn_id").itertuples():
        pid = int(row.product_id)
        if pid not in level:
            level[pid], admitted[pid], refused[pid] = opening.get(pid), 0, 0
        if row.transaction_type == "IN" and level[pid] is not None:
            level[pid] += int(row.quantity)
        elif row.transaction_type == "OUT":
            if level[pid] is None:
                admitted[pid] += 1
            elif level[pid] >= int(row.quantity):
                admitted[pid] += 1
                level[pid] -= int(row.quantity)
            else:
                refused[pid] += 1
    return {pid: (admitted[pid], refused[pid], level[pid]) for pid in level}


def test_stock_admission_equals_sequential_replay(spark, odd):
    got = {r.product_id: (r.admitted_out, r.rejected_out, r.closing_stock)
           for r in jobs.stream_stock_admission(spark, odd).collect()}
    ledger = pd.read_parquet(os.path.join(odd, "stock_movement.parquet"))
    products = pd.read_parquet(os.path.join(odd, "product.parquet"))
    assert got == brute_force_admission(ledger, products)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["IN", "OUT", "out", "RETURN"]), st.integers(0, 30)),
                max_size=60),
       st.dictionaries(st.integers(1, 3), st.one_of(st.none(), st.integers(-5, 40))))
def test_fold_equals_plain_replay(moves, stock):
    """Random movement sequences (product 4 and some others unknown, odd types, zero quantities)."""
    ledger = pd.DataFrame({"stock_txn_id": list(range(len(moves), 0, -1)),
                           "product_id": [m[0] for m in moves], "transaction_type": [m[1] for m in moves],
                           "quantity": [m[2] for m in moves]})
    products = pd.DataFrame({"product_id": list(stock), "stock_quantity": list(stock.values())})
    expected = brute_force_admission(ledger, products)
    book = {}
    rows = ledger.assign(opening_stock=[stock.get(p) for p in ledger["product_id"]])
    fold(book, rows)
    got = {pid: (e[ADMITTED], e[REFUSED], e[LEVEL]) for pid, e in book.items()}
    assert got == expected


def test_movements_of_a_popular_product_are_packed_in_order(spark):
    """One task decides on all withdrawals of a product; it must not have to sort each of them."""
    rows = [(i, 1 + (i % 10 == 0), ("IN", "OUT", "RETURN", None)[i % 4], i % 7 or None) for i in range(30_000, 0, -1)]
    ledger = spark.createDataFrame(rows, "stock_txn_id long, product_id long, transaction_type string, quantity int")
    runs = sorted(jobs.movement_runs(ledger).collect(), key=lambda r: (r.product_id, r.first, r.last))
    assert len(runs) < 10
    got = [(i, r.product_id, kind, q) for r in runs for i, kind, q in zip(r.stock_txn_id, r.kind, r.quantity, strict=True)]
    assert got == [(i, p, {"IN": 1, "OUT": 2}.get(kind, 0), q) for i, p, kind, q in sorted(rows, key=lambda x: (x[1], x[0]))]


def test_admission_rule_on_made_up_rows():
    rows = pd.DataFrame({"stock_txn_id": [3, 1, 2, 4, 5], "transaction_type": ["OUT", "OUT", "IN", "out", "OUT"],
                         "quantity": [8, 5, 2, 1, 3]})
    decided, final = admit_frame(rows, 6)
    assert list(decided["stock_txn_id"]) == [1, 2, 3, 4, 5]
    assert list(decided["admitted"]) == [True, False, False, False, True]
    assert final == 0


def brute_force_status_changes(audit: pd.DataFrame) -> set:
    import json
    out, state = set(), {}
    for row in audit.sort_values("log_id").itertuples():
        if row.table_name != "Orders" or row.operation != "UPDATE" or pd.isna(row.record_id):
            continue
        try:
            new = json.loads(row.new_values)["order_status"]
        except Exception:
            continue
        if not isinstance(new, str):
            continue
        oid = int(row.record_id)
        if oid not in state:
            try:
                old = json.loads(row.old_values)["order_status"] if isinstance(row.old_values, str) else None
            except Exception:
                old = None
            state[oid] = old
        if state[oid] is not None and state[oid] != new:
            out.add((int(row.log_id), oid, state[oid], new))
        state[oid] = new
    return out


def test_status_changes_equal_replay(spark, small):
    got = {tuple(r) for r in jobs.stream_status_changes(spark, small).collect()}
    audit = pd.read_parquet(os.path.join(small, "audit_log.parquet"))
    assert got == brute_force_status_changes(audit)


RESTARTS = {
    "levels": ("stock_movement", "product", jobs.start_stock_levels, jobs.current_stock_levels, jobs.stream_stock_levels),
    "totals": ("order_detail", "sales_order", jobs.start_order_totals, jobs.current_order_totals, jobs.stream_order_totals),
    "admission": ("stock_movement", "product", jobs.start_stock_admission, jobs.current_stock_admission, jobs.stream_stock_admission),
    "changes": ("audit_log", None, jobs.start_status_changes, jobs.status_changes, jobs.stream_status_changes),
    "counts": ("audit_log", None, jobs.start_audit_counts, lambda spark, folder: jobs.audit_counts(folder).current(spark), jobs.stream_audit_counts),
    "dedup": ("audit_log", None, jobs.start_audit_dedup, lambda spark, folder: jobs.clean_audit_log(spark, folder).select("log_id", "copies"),
              jobs.stream_audit_dedup),
}


@pytest.mark.parametrize("name", sorted(RESTARTS))
def test_a_restart_neither_loses_nor_repeats_rows(spark, small, tmp_path, name):
    """The first part of a table arrives, the job runs and stops, the rest arrives: the result is that of one run over all."""
    table, other, start, current, whole = RESTARTS[name]
    rows = spark.read.parquet(f"{small}/{table}.parquet")
    key = F.col(rows.columns[0])
    middle = rows.select(F.percentile_approx(key, 0.6)).first()[0]
    given = [spark.read.parquet(f"{small}/{other}.parquet")] if other else []
    for part, some in enumerate((rows.filter(key <= middle), rows.filter(key > middle))):
        some.coalesce(1).write.parquet(str(tmp_path / f"part{part}"))
        file = next((tmp_path / f"part{part}").glob("*.parquet"))
        (tmp_path / "landing").mkdir(exist_ok=True)
        shutil.copy(file, tmp_path / "landing" / f"{part}.parquet")
        for _ in range(2):                                                # the second call finds nothing new
            start(table_stream(spark, str(tmp_path / "landing"), table, glob="*.parquet"), *given, str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    got = [str(r) for r in current(spark, str(tmp_path / "out")).collect()]
    assert got and sorted(got) == sorted(str(r) for r in whole(spark, small).collect())


def test_a_repeated_batch_counts_once(spark, tmp_path):
    table = jobs.audit_counts(str(tmp_path))
    hour = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(hour, "Orders", "UPDATE", 2), (hour, None, "UPDATE", 1)], jobs.COUNT_SCHEMA)
    for batch in (0, 0, 1, 0, 1):
        table.add(rows, batch)
    assert sorted((r.table_name or "", r.events) for r in table.current(spark).collect()) == [("", 2), ("Orders", 4)]


def test_rows_count_however_late_they_are(spark, tmp_path):
    """One row is dated a year ahead; made-up rows of a normal day follow in the next batch."""
    audit = [(k, "Orders", "UPDATE", 1, "a", None, None, when) for k, when in enumerate(
        [dt.datetime(2027, 3, 1, 5)] + [dt.datetime(2026, 3, 1, k % 3) for k in range(9)] + [None])]
    for part in (audit[:1], audit[1:]):
        spark.createDataFrame(part, SCHEMAS["audit_log"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        jobs.start_audit_counts(table_stream(spark, str(tmp_path / "landing"), "audit_log", glob="*.parquet"), str(tmp_path / "c"), str(tmp_path / "out"))
    assert sorted(r.events for r in jobs.audit_counts(str(tmp_path / "out")).current(spark).collect()) == [1, 3, 3, 3]
    assert sorted(r.events for r in jobs.closed_windows(spark, str(tmp_path / "out")).collect()) == [3, 3, 3]


def test_refused_withdrawals_are_written_with_their_message(spark, tmp_path):
    """Made-up ledger rows for one known and one unknown product."""
    src = tmp_path / "landing"
    ts = dt.datetime(2026, 3, 1)
    ledger = spark.createDataFrame([(1, 1, "OUT", 4, ts), (2, 1, "OUT", 3, ts), (3, 1, "IN", 5, ts),
                                    (4, 1, "OUT", 3, ts), (5, 9, "OUT", 50, ts)], SCHEMAS["stock_movement"])
    ledger.coalesce(1).write.parquet(str(src / "stock_movement.parquet"))
    products = spark.createDataFrame([(1, "Mouse", None, 6, 1)], SCHEMAS["product"])
    stream = spark.readStream.schema(SCHEMAS["stock_movement"]).parquet(str(src / "stock_movement.parquet"))
    sink = str(tmp_path / "out")
    jobs.start_stock_admission(stream, products, str(tmp_path / "ckpt"), sink)
    rejected = [tuple(r) for r in jobs.rejected_withdrawals(spark, sink).select("stock_txn_id", "message").collect()]
    assert rejected == [(2, "Insufficient stock for product_id 1. Available: 2, Requested: 3")]
    levels = {r.product_id: (r.opening_stock, r.admitted_out, r.rejected_out, r.closing_stock)
              for r in jobs.current_stock_admission(spark, sink).collect()}
    assert levels == {1: (6, 2, 1, 4), 9: (None, 1, 0, None)}


def test_clean_audit_table_holds_first_deliveries(spark, odd, tmp_path):
    sink = str(tmp_path / "clean")
    jobs.start_audit_dedup(table_stream(spark, odd, "audit_log"), str(tmp_path / "ckpt"), sink)
    clean = jobs.clean_audit_log(spark, sink).drop("copies")
    sql = """SELECT min(log_id) AS log_id, table_name, operation, record_id, changed_by, old_values, new_values,
                    changed_at FROM audit_log
             GROUP BY table_name, operation, record_id, changed_by, old_values, new_values, changed_at"""
    assert_matches_sql(clean.select("log_id", *jobs.DEDUP_KEY), sql, odd)


def test_an_empty_sink_reads_as_no_rows(spark, tmp_path):
    sink = str(tmp_path / "never_written")
    assert jobs.current_stock_levels(spark, sink).count() == 0
    assert jobs.current_stock_levels(spark, sink).columns == [f.name for f in jobs.LEVEL_SCHEMA.fields]


def test_stream_reads_tables_of_one_file_and_of_many(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/audit_log.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "audit_log.parquet"))
    for folder in (small, str(tmp_path)):
        seen = []
        run_to_end(table_stream(spark, folder, "audit_log"), str(tmp_path / f"state{len(folder)}"),
                   lambda batch, _: seen.append(batch.count()), "append")
        assert sum(seen) == rows.count()

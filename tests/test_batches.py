"""Batches of changes against a serial replay, and their undo scripts run in a database."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import duckdb
import pytest

from fleetscope.operators.batches import replay_batches, undo_statements
from fleetscope.sources.tables import read_table

COLUMNS = ["payment_id", "server", "account_code", "merchant_id", "created_at", "amount", "note"]
SCHEMA = "payment_id bigint, server string, account_code string, merchant_id bigint, created_at timestamp_ntz, amount decimal(12,2), note string"
REQUEST = "change_id bigint, batch_id bigint, change_no int, server string, op string, var string, " + SCHEMA.replace("server string, ", "")


class Fault(Exception):
    pass


def _serial(table, requests, columns, optional, every):
    """One change after another on a dict of rows: ``rows, outcomes``."""
    rows, outcomes = {(r["server"], r["payment_id"]): dict(r) for r in table}, {}
    top = {}
    for r in [*table, *[q for q in requests if q["op"] == "upsert" and q["payment_id"]]]:
        top[r["server"]] = max(top.get(r["server"], 0), r["payment_id"])
    for server, batch in sorted({(r["server"], r["batch_id"]) for r in requests}):
        changes = sorted((r for r in requests if (r["server"], r["batch_id"]) == (server, batch)), key=lambda r: (r["change_no"], r["change_id"]))
        saved, ids, variables, last, done = dict(rows), dict(top), {}, None, []
        for n, r in enumerate(changes, 1):
            try:
                op, var, key = r["op"], r["var"], r["payment_id"]
                if op not in ("insert", "update", "upsert", "delete", "set") or (op == "insert" and key):
                    raise Fault
                if op == "insert":
                    last = key = top[server] = top.get(server, 0) + 1
                key = key or last
                if key is None or (op == "set" and (var is None or var in variables)) or (op != "set" and var and var not in variables):
                    raise Fault
                new = {c: r[c] for c in columns}
                if op != "set" and var:
                    new["amount"] = variables[var]
                if op in ("insert", "upsert"):
                    if any(new[c] is None for c in columns if c not in optional):
                        raise Fault
                    rows[server, key] = {**new, "server": server, "payment_id": key}
                elif op == "set":
                    if (server, key) not in rows:
                        raise Fault
                    variables[var] = rows[server, key]["amount"]
                elif op == "delete":
                    rows.pop((server, key), None)
                elif (server, key) in rows:
                    rows[server, key] = rows[server, key] | {c: v for c, v in new.items() if v is not None}
            except Fault:
                outcomes |= {c: "rolled back" for c in done} | {r["change_id"]: "failed"} | {q["change_id"]: "skipped" for q in changes[n:]}
                rows, top = saved, ids
                break
            done.append(r["change_id"])
            if every and n % every == 0:
                outcomes |= {c: "committed" for c in done}
                saved, ids, done = dict(rows), dict(top), []
        else:
            outcomes |= {c: "committed" for c in done}
    return rows, outcomes


def _undone(payments, new_rows, statements):
    """The new rows after the statements have run in DuckDB, which wants an E before strings with escapes."""
    database = duckdb.connect()
    kinds = {f.name: f.dataType.simpleString().replace("timestamp_ntz", "timestamp").replace("string", "varchar") for f in payments.schema}
    database.execute(f"create table payments ({', '.join(f'{c} {k}' for c, k in kinds.items())})")
    if new_rows:
        database.executemany(f"insert into payments values ({', '.join('?' * len(kinds))})", new_rows)
    for s in statements:
        database.execute(re.sub(r"'((?:[^'\\]|\\.)*)'", r"E'\1'", s, flags=re.S))
    return sorted(database.execute("select * from payments").fetchall(), key=repr)


def _compare(payments, requests, every):
    table, asked = [r.asDict() for r in payments.collect()], [r.asDict() for r in requests.collect()]
    columns = [c for c in payments.columns if c not in ("server", "payment_id")]
    rows, outcomes = _serial(table, asked, columns, ("account_code", "note"), every)
    done = replay_batches(payments, requests, every)
    new = [tuple(r) for r in done.table.collect()]
    assert sorted(new, key=repr) == sorted((tuple(r[c] for c in payments.columns) for r in rows.values()), key=repr)
    audit = {r.change_id: r for r in done.audit.collect()}
    assert {c: r.outcome for c, r in audit.items()} == outcomes
    assert all((r.reason is not None) == (r.outcome == "failed") for r in audit.values())
    script = undo_statements(done.undo, payments).collect()
    at = payments.columns.index("server")
    for server in {r.server for r in script}:
        steps = sorted((r.step, r.stmt) for r in script if r.server == server)
        assert [n for n, _ in steps] == list(range(1, len(steps) + 1))
        before = sorted((tuple(r[c] for c in payments.columns) for r in table if r["server"] == server), key=repr)
        assert _undone(payments, [r for r in new if r[at] == server], [s for _, s in steps]) == before
    return audit


@pytest.mark.parametrize("every", [0, 4])
def test_equals_a_serial_replay(spark, every):
    rng = random.Random(5 + every)
    time = lambda: dt.datetime(2024, 3, 1, 5, 6, 7, rng.choice([0, 120000, 5]))
    values = lambda: (rng.choice(["A", "b'", None]), rng.randint(1, 9), time(), Decimal(rng.randint(1, 900)) / 100, rng.choice([None, "", "NULL", "a\\b\n\t'é"]))
    table = [(i, f"s{i % 2}", *values()) for i in range(1, 13)]
    requests = []
    for batch in range(18):
        for no in range(rng.choice([1, 3, 9, 14])):
            op = rng.choices(["insert", "update", "upsert", "delete", "set", None], [20, 40, 20, 15, 25, 0.3])[0]
            row = list(values())
            if op in ("update", "delete", "set"):
                row = [v if rng.random() < 0.4 else None for v in row]
            elif rng.random() < 0.01:
                row[1] = None
            var = f"v{no}" if op == "set" else rng.choice([f"v{rng.randrange(max(1, no))}"] + [None] * 12)
            key = None if op == "insert" or rng.random() < 0.05 else rng.choice([1, 2, 3, rng.randint(1, 20)])
            requests.append((len(requests), batch, no + 1, f"s{batch % 3}", op, var, key, *row))
    audit = _compare(spark.createDataFrame(table, SCHEMA), spark.createDataFrame(requests, REQUEST), every)
    assert {"committed", "failed", "skipped", "rolled back"} <= {r.outcome for r in audit.values()}


def test_amounts_pass_through_chains_of_variables(spark):
    row = (None, 1, dt.datetime(2024, 3, 1), Decimal("1.00"), None)
    table = [(i, "s", *row[:3], Decimal(i), None) for i in range(1, 12)]
    # Each payment takes the amount of the one before it, so the first amount reaches them all.
    requests = [(2 * i + u, 1, 2 * i + u, "s", "update" if u else "set", f"v{i}", i + u, *[None] * 5) for i in range(1, 11) for u in (0, 1)]
    _compare(spark.createDataFrame(table, SCHEMA), spark.createDataFrame(requests, REQUEST), 0)


def test_given_requests(spark, sf001):
    _compare(read_table(spark, sf001, "payments"), read_table(spark, sf001, "change_requests"), 100)


def test_empty_tables(spark):
    payments, requests = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], REQUEST)
    done = replay_batches(payments, requests)
    assert (done.table.count(), done.audit.count(), undo_statements(done.undo, payments).count()) == (0, 0, 0)

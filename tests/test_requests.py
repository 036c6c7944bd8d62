"""Import command lines, partition values, request checks and restart chains, on made-up requests."""

import datetime as dt
from tidemill.plans.imports import UsageError, parse_args

REQ = (
    "request_id bigint, submitted_at timestamp_ntz, job_kind string, cmdline string, source_endpoint string, "
    "target_endpoint string, write_mode string, partition_value string, previous_request_id bigint, status string"
)
T0 = dt.datetime(2024, 5, 1, 8, 0)


def req(i, kind="import", cmd=None, src=None, tgt=None, mode=None, pv=None, prev=None, status=None, minutes=0):
    return (i, T0 + dt.timedelta(minutes=minutes), kind, cmd, src, tgt, mode, pv, prev, status)


def test_parse_args_for_the_job():
    a = parse_args(["-partition", "2024-03-15", "-source", "SELECT 1", "-target", "t"])
    assert (a.source, a.target, a.partition) == ("SELECT 1", "t", "2024-03-15")
    for bad in (["-source", "SELECT 1"], ["-source", "SELECT 1", "-target"], ["-target", "t", "-source", "-partition", "1"]):
        try:
            parse_args(bad)
            raise AssertionError(bad)
        except UsageError:
            pass


def brute_force_chains(rows):
    by_id = {r[0]: r for r in rows}
    out = {}
    for r in rows:
        cur, depth = r[0], 0
        while by_id[cur][8] is not None and by_id[cur][8] in by_id:
            cur, depth = by_id[cur][8], depth + 1
        out[r[0]] = (cur, depth)
    latest = {}
    for rid, (root, _) in out.items():
        key = (by_id[rid][1], rid)
        if root not in latest or key > latest[root][0]:
            latest[root] = (key, by_id[rid][9])
    word = {None: "pending", "sucess": "success"}
    return {rid: (root, d, word.get(latest[root][1], latest[root][1])) for rid, (root, d) in out.items()}

"""Expected results computed row by row in plain Python, straight from the
definitions of each job.  Slow, simple and independent of Spark."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pyarrow.parquet as pq

from tests import plain_decoder as P
from tests.oracle_rows import accepted, messages

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
WIRE = P.WIRE_NAMES


def naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def micros(ts):
    d = ts - EPOCH if ts.tzinfo else ts - EPOCH.replace(tzinfo=None)
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def arrival_ms(ts):
    return micros(ts) // 1000


def ident(m):
    return (m["topic"], m["kafka_partition"], m["kafka_offset"])


def order_key(m):
    return (m["kafka_ts"], m["kafka_partition"], m["kafka_offset"], m["topic"])


def f(m, name):
    return m["fields"][name]


def parse_event_time(ts_raw):
    if ts_raw is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", ts_raw):
        s = int(ts_raw)
        if -62135596800 <= s <= 253402300799:
            return (EPOCH + dt.timedelta(seconds=s)).replace(tzinfo=None)
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", ts_raw):
        y, mo, d = (int(x) for x in ts_raw.split("-"))
        try:
            return dt.datetime(y, mo, d)
        except ValueError:
            return None
    return None


def et_ms(t):
    return micros(t.replace(tzinfo=dt.timezone.utc)) // 1000


def keyed(d):
    return [m for m in accepted(d) if f(m, "serverId") is not None]


def per_server(d):
    by = defaultdict(list)
    for m in keyed(d):
        by[f(m, "serverId")].append(m)
    for v in by.values():
        v.sort(key=order_key)
    return by


def utc_day(ts):
    return naive(ts).date()


# ---------------------------------------------------------------- topic jobs

def alarm_count_feed(d, subset=None):
    rows = accepted(d) if subset is None else subset
    return {(*ident(m), f(m, "serverId"), m["alarm_count"]) for m in rows}


def alarm_count_text_feed(d):
    return {(*ident(m), f(m, "serverId"), str(m["alarm_count"])) for m in accepted(d)}


def event_time(d):
    return {(*ident(m), f(m, "timestamp"), parse_event_time(f(m, "timestamp"))) for m in accepted(d)}


def _event_timers(d):
    timers, latest = set(), None
    for m in keyed(d):
        t = parse_event_time(f(m, "timestamp"))
        if t is None:
            continue
        ms = et_ms(t)
        timers.add((f(m, "serverId"), ms + 3000))
        latest = ms if latest is None else max(latest, ms)
    return timers, latest


def event_timer_firings(d):
    timers, latest = _event_timers(d)
    return {t for t in timers if t[1] <= latest}


def event_timer_totals(d):
    timers, latest = _event_timers(d)
    no_time = sum(1 for m in keyed(d) if parse_event_time(f(m, "timestamp")) is None)
    return {(len(timers), sum(1 for t in timers if t[1] <= latest), no_time)}


def timer_messages(d):
    return {(s, ms, f"{ms}定时器出发") for s, ms in event_timer_firings(d)}


def arrival_timer_firings(d):
    rows = keyed(d)
    as_of = max(arrival_ms(m["kafka_ts"]) for m in rows)
    return {(f(m, "serverId"), arrival_ms(m["kafka_ts"]) + 1000) for m in rows
            if arrival_ms(m["kafka_ts"]) + 1000 <= as_of}


def latest_deadlines(d):
    return {(s, arrival_ms(seq[-1]["kafka_ts"]) + 1000) for s, seq in per_server(d).items()}


def silent_servers(d, delay=1000):
    by = per_server(d)
    as_of = max(arrival_ms(m["kafka_ts"]) for seq in by.values() for m in seq)
    out = set()
    for s, seq in by.items():
        for i, m in enumerate(seq):
            dl = arrival_ms(m["kafka_ts"]) + delay
            if i + 1 < len(seq) and arrival_ms(seq[i + 1]["kafka_ts"]) <= dl:
                continue
            if dl <= as_of:
                out.add((s, dl))
    return out


def server_silence_episodes(d, delay=3_600_000):
    by = per_server(d)
    as_of = max(arrival_ms(m["kafka_ts"]) for seq in by.values() for m in seq)
    out = set()
    for s_id, seq in by.items():
        instants = sorted({arrival_ms(m["kafka_ts"]) for m in seq})
        for i, a in enumerate(instants):
            nxt = instants[i + 1] if i + 1 < len(instants) else None
            end = nxt if nxt is not None else as_of
            if end - a > delay:
                to_ts = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
                out.add((s_id, to_ts(a), None if nxt is None else to_ts(nxt), end - a))
    return out


def partition_skew_report(d):
    counts = defaultdict(Counter)
    for m in keyed(d):
        counts[(m["kafka_partition"], utc_day(m["kafka_ts"]))][f(m, "serverId")] += 1
    out = set()
    for (p, day), c in counts.items():
        total = sum(c.values())
        top, n = sorted(c.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[0]
        out.add((p, day, total, top, n, round(n / total, 6)))
    return out


def upsert_deadline_state(d):
    stored = {r["server_id"]: r["deadline_ms"] for r in pq.read_table(f"{d}/deadline_state.parquet").to_pylist()}
    new = dict(latest_deadlines(d))
    out = set()
    for s in set(stored) | set(new):
        vals = [v for v in (stored.get(s), new.get(s)) if v is not None]
        dl = max(vals)
        out.add((s, dl, s not in stored or dl != stored[s]))
    return out


def _rises(d):
    rows = []
    for s, seq in per_server(d).items():
        rise, prev, start = 0, None, None
        for m in seq:
            if prev is not None and m["alarm_count"] > prev:
                rise += 1
            else:
                rise, start = 0, m
            rows.append((m, rise, prev, start))
            prev = m["alarm_count"]
    return rows


def rising_alarm_alerts(d, rises=3):
    return {(*ident(m), f(m, "serverId"), naive(m["kafka_ts"]), m["alarm_count"], r)
            for m, r, _, _ in _rises(d) if r >= rises}


def rising_alarms_rises2(d):
    return rising_alarm_alerts(d, 2)


def rising_alarm_episodes(d):
    runs = defaultdict(list)
    for m, r, _, start in _rises(d):
        runs[(f(m, "serverId"), ident(start))].append((m, r, start))
    out = set()
    for (s, _), items in runs.items():
        last_m, last_r, start = items[-1]
        if last_r >= 3:
            out.add((s, start["kafka_partition"], start["kafka_offset"], naive(start["kafka_ts"]),
                     naive(last_m["kafka_ts"]), last_r + 1, start["alarm_count"], last_m["alarm_count"]))
    return out


def longest_rise_per_server(d):
    agg = defaultdict(lambda: [0, 0, 0])
    for m, r, _, _ in _rises(d):
        a = agg[f(m, "serverId")]
        a[0] += 1
        a[1] = max(a[1], r)
        a[2] += r >= 3
    return {(s, *v) for s, v in agg.items()}


def rising_alerts_per_server_day(d):
    agg = defaultdict(lambda: [0, 0])
    for m, r, _, _ in _rises(d):
        if r >= 3:
            a = agg[(f(m, "serverId"), utc_day(m["kafka_ts"]))]
            a[0] += 1
            a[1] = max(a[1], r)
    return {(*k, *v) for k, v in agg.items()}


def alarm_transitions(d):
    c = Counter((prev, m["alarm_count"]) for m, _, prev, _ in _rises(d) if prev is not None)
    return {(*k, v) for k, v in c.items()}


def out_of_order_events(d):
    out = set()
    for s, seq in per_server(d).items():
        best = None
        for m in seq:
            t = parse_event_time(f(m, "timestamp"))
            if t is None:
                continue
            if best is not None and t < best:
                out.add((*ident(m), s, t, int((best - t).total_seconds())))
            best = t if best is None else max(best, t)
    return out


def current_server_status(d):
    out = set()
    for s, seq in per_server(d).items():
        m = seq[-1]
        out.add((s, naive(m["kafka_ts"]), f(m, "timestamp"), f(m, "location"), m["alarm_count"], len(seq)))
    return out


def best_shift(seq):
    """``seq``: (time, count) pairs; every split is tried, in fractions."""
    n, s, q = len(seq), sum(c for _, c in seq), sum(c * c for _, c in seq)
    whole = Fraction(n * q - s * s, n or 1)
    best, n1, s1 = None, 0, 0
    for t, group in groupby(sorted(seq), key=lambda x: x[0]):
        if n1:
            error = q - Fraction(s1 * s1, n1) - Fraction((s - s1) ** 2, n - n1)
            if error < (whole if best is None else best[0]):
                best = error, t, n1, s1
        for _, c in group:
            n1, s1 = n1 + 1, s1 + c
    if best is None:
        return None
    error, t, n1, s1 = best
    return t, n, s1 / n1, (s - s1) / (n - n1), float((whole - error) / whole)


def server_alarm_shift(d):
    out = set()
    for server, seq in per_server(d).items():
        usual = [(naive(m["kafka_ts"]), m["alarm_count"]) for m in seq if 0 <= m["alarm_count"] <= 8]
        if shift := best_shift(usual):
            out.add((server, *shift))
    return out


def server_alarm_stats(d):
    out = set()
    for s, seq in per_server(d).items():
        counts = [m["alarm_count"] for m in seq]
        total = sum(counts)
        out.add((s, len(seq), min(counts), max(counts), Decimal(total), round(float(Decimal(total)) / len(seq), 6),
                 naive(min(m["kafka_ts"] for m in seq)), naive(max(m["kafka_ts"] for m in seq))))
    return out


def location_alarm_summary(d):
    agg = defaultdict(lambda: [0, 0, set()])
    for m in accepted(d):
        a = agg[f(m, "location")]
        a[0] += 1
        a[1] += m["alarm_count"]
        if f(m, "serverId") is not None:
            a[2].add(f(m, "serverId"))
    return {(k, v[0], Decimal(v[1]), len(v[2])) for k, v in agg.items()}


def top_talkers(d):
    c = Counter(f(m, "serverId") for m in keyed(d))
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:10]
    return {(i + 1, s, n) for i, (s, n) in enumerate(ranked)}


def exact_active_servers_hourly(d):
    by = defaultdict(set)
    for m in keyed(d):
        by[naive(m["kafka_ts"]).replace(minute=0, second=0, microsecond=0)].add(f(m, "serverId"))
    return {h: len(v) for h, v in by.items()}


def alarm_counts_by_day(d):
    by = defaultdict(list)
    for m in accepted(d):
        by[utc_day(m["kafka_ts"])].append(m["alarm_count"])
    return {k: sorted(v) for k, v in by.items()}


def _lag_bucket(lag):
    if lag < 0:
        return "future"
    for name, hi in (("under_10s", 10), ("under_10m", 600), ("under_6h", 21600), ("under_1d", 86400)):
        if lag < hi:
            return name
    return "days"


def event_lag_histogram(d):
    agg = {}
    for m in accepted(d):
        t = parse_event_time(f(m, "timestamp"))
        if t is None:
            continue
        lag = math.floor((micros(m["kafka_ts"]) - micros(t.replace(tzinfo=dt.timezone.utc))) / 1_000_000)
        b = _lag_bucket(lag)
        n, mx = agg.get(b, (0, None))
        agg[b] = (n + 1, lag if mx is None else max(mx, lag))
    return {(b, *v) for b, v in agg.items()}


def servers_split_across_partitions(d):
    out = set()
    for s, seq in per_server(d).items():
        parts = {m["kafka_partition"] for m in seq}
        if len(parts) >= 2:
            out.add((s, len(parts), len(seq)))
    return out


def _variants(counts, canon):
    groups = defaultdict(set)
    for raw in counts:
        groups[canon(raw)].add(raw)
    return {(canon(raw), raw, n) for raw, n in counts.items() if len(groups[canon(raw)]) >= 2}


def _strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def server_id_variants(d):
    def canon(s):
        t = _strip(s)
        if re.fullmatch(r"[0-9]+", t):
            return t.lstrip("0") or "0"
        return t
    return _variants(Counter(f(m, "serverId") for m in keyed(d)), canon)


def location_variants(d):
    counts = Counter(f(m, "location") for m in accepted(d) if f(m, "location") is not None)
    return _variants(counts, lambda s: _strip(unicodedata.normalize("NFKC", s)))


def key_payload_mismatch(d):
    out = set()
    for m in accepted(d):
        if m["msg_key"] is None:
            continue
        k = P.utf8_text(m["msg_key"])
        s = f(m, "serverId")
        if k is None or s is None or k != s:
            out.add((*ident(m), k, s))
    return out


def rekey_topic_by_server(d):
    return {(*ident(m), f(m, "serverId").encode("utf-8"), bytes(m["msg_value"])) for m in keyed(d)}


def duplicate_payload_report(d):
    by = defaultdict(list)
    for m in messages(d):
        if m["msg_value"] is not None:
            by[bytes(m["msg_value"])].append(m["kafka_ts"])
    return {(P.utf8_text(v), len(ts), naive(min(ts)), naive(max(ts))) for v, ts in by.items() if len(ts) >= 2}


def oversized_payloads(d):
    return {(*ident(m), naive(m["kafka_ts"]), len(m["msg_value"])) for m in messages(d)
            if m["msg_value"] is not None and len(m["msg_value"]) > 1024}


def extra_field_report(d):
    c = Counter()
    for m in messages(d):
        pairs = P.parse_object(m["payload"])
        if pairs is None:
            continue
        for name in {k for k, _ in pairs}:
            c[name] += 1
    return {(k, v, k in WIRE) for k, v in c.items()}


def partition_hourly_rate(d):
    agg = defaultdict(lambda: [0, 0])
    for m in messages(d):
        a = agg[(m["kafka_partition"], naive(m["kafka_ts"]).replace(minute=0, second=0, microsecond=0))]
        a[0] += 1
        a[1] += len(m["msg_value"]) if m["msg_value"] is not None else 0
    return {(*k, *v) for k, v in agg.items()}


def partition_lag_report(d):
    commits = {(r["topic"], r["kafka_partition"]): r["next_offset"]
               for r in pq.read_table(f"{d}/consumer_offsets.parquet").to_pylist()}
    offs = defaultdict(list)
    for m in messages(d):
        offs[(m["topic"], m["kafka_partition"])].append(m["kafka_offset"])
    out = set()
    for k in set(commits) | set(offs):
        nxt = commits.get(k)
        end = max(offs[k]) + 1 if offs.get(k) else None
        lag = None if nxt is None else sum(1 for o in offs.get(k, []) if o >= nxt)
        out.add((*k, nxt, end, lag))
    return out


def payload_error_summary(d):
    c = Counter((utc_day(m["kafka_ts"]), m["outcome"]) for m in messages(d))
    days = Counter()
    for (day, _), n in c.items():
        days[day] += n
    return {(day, o, n, round(n / days[day], 9)) for (day, o), n in c.items()}


def payload_text(d):
    out = set()
    for m in messages(d):
        v = m["msg_value"]
        out.add((*ident(m), naive(m["kafka_ts"]), P.utf8_text(m["msg_key"]), P.utf8_text(v),
                 v is None or P.utf8_text(v) is not None))
    return out


def distinct_messages(d):
    return {(*ident(m), naive(m["kafka_ts"]), None if m["msg_key"] is None else bytes(m["msg_key"]),
             None if m["msg_value"] is None else bytes(m["msg_value"])) for m in messages(d)}


def replay_from_time(d):
    start = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    return alarm_count_feed(d, [m for m in accepted(d) if m["kafka_ts"] >= start])


def resume_from_committed_offsets(d):
    commits = {(r["topic"], r["kafka_partition"]): r["next_offset"]
               for r in pq.read_table(f"{d}/consumer_offsets.parquet").to_pylist()}
    return alarm_count_feed(d, [m for m in accepted(d) if (m["topic"], m["kafka_partition"]) in commits
                                and m["kafka_offset"] >= commits[(m["topic"], m["kafka_partition"])]])


def alerts_by_event_day(d):
    out = set()
    for m in accepted(d):
        t = parse_event_time(f(m, "timestamp"))
        out.add((*ident(m), f(m, "serverId"), f(m, "location"), m["alarm_count"], t, None if t is None else t.date()))
    return out


def rejected_payloads(d):
    return {(*ident(m), m["outcome"], m["payload"]) for m in messages(d) if m["outcome"] != "accepted"}


def extract_fields(d):
    return {(*ident(m), *m["fields"].values()) for m in messages(d) if m["fields"] is not None}


def decode_alerts(d):
    return {(*ident(m), naive(m["kafka_ts"]), f(m, "timestamp"), f(m, "serverId"), f(m, "location"), m["alarm_count"])
            for m in accepted(d)}


def recovered_payloads(d):
    out = set()
    for m in messages(d):
        if m["outcome"] != "malformed_json" or m["payload"] is None:
            continue
        text = unquote(m["payload"])
        outcome, fields, count = P.classify(text)
        if outcome == "accepted":
            out.add((*ident(m), text, fields["timestamp"], fields["serverId"], fields["location"], count))
    return out


def arrival_timers_cancel_same(d):
    return set()


def silent_servers_one_day(d):
    return silent_servers(d, 86_400_000)


# ---------------------------------------------------------------- readings

def readings(d):
    return pq.read_table(f"{d}/readings.parquet").to_pylist()


def json_text(v):
    if v is None:
        return "null"
    out = ['"']
    for ch in str(v):
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ord(ch) < 0x20:
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def _epoch_s(ts):
    return None if ts is None else micros(ts) // 1_000_000


def _wire_values(r):
    return [_epoch_s(r["collected_at"]), r["server_id"], r["cpu_core"], r["mem_free"], r["disk_free"],
            r["location"], r["alarm_count"]]


def encode_json(d):
    return {(r["reading_id"], "{" + ",".join(f'"{n}":{json_text(v)}' for n, v in zip(WIRE, _wire_values(r))) + "}")
            for r in readings(d)}


def _tsv(v):
    if v is None:
        return ""
    s = str(v)
    if any(c in s for c in '\t\r\n"'):
        return '"' + s.replace('"', '""') + '"'
    return s


def encode_tsv(d):
    return {(r["reading_id"], "\t".join(_tsv(v) for v in _wire_values(r))) for r in readings(d)}


def publish_readings_tsv(d):
    return encode_tsv(d)


def publish_readings_json(d):
    payloads = dict(encode_json(d))
    return {(r["reading_id"], "etl", r["server_id"], payloads[r["reading_id"]]) for r in readings(d)}


def stamp_epoch(d):
    return {(r["reading_id"], None if r["collected_at"] is None else str(_epoch_s(r["collected_at"])))
            for r in readings(d)}


def stamp_date(d):
    return {(r["reading_id"], None if r["collected_at"] is None else utc_day(r["collected_at"]).isoformat())
            for r in readings(d)}


def readings_double_sent(d):
    groups = defaultdict(list)
    for r in readings(d):
        groups[tuple(v for k, v in r.items() if k != "reading_id")].append(r["reading_id"])
    return {(min(v), len(v)) for v in groups.values() if len(v) >= 2}


def readings_out_of_domain(d):
    out = set()
    for r in readings(d):
        failed = tuple(n for n, lo, hi in (("cpu_core", 0, 63), ("mem_free", 0, 127), ("disk_free", 0, 9999),
                                           ("alarm_count", 0, 8)) if r[n] is None or not lo <= r[n] <= hi)
        if failed:
            out.add((r["reading_id"], failed))
    return out


def json_roundtrip_mismatches(d):
    payloads = dict(encode_json(d))
    out = set()
    for r in readings(d):
        outcome, fields, count = P.classify(payloads[r["reading_id"]])
        if outcome != "accepted":
            out.add((r["reading_id"], outcome))
            continue
        ts = None if r["collected_at"] is None else str(_epoch_s(r["collected_at"]))
        if (fields["timestamp"], fields["serverId"], fields["location"], count) != (
                ts, r["server_id"], r["location"], r["alarm_count"]):
            out.add((r["reading_id"], "mismatch"))
    return out


# ---------------------------------------------------------------- landed lines

def lines(d):
    return pq.read_table(f"{d}/landed_lines.parquet").to_pylist()


def unquote(s):
    if s is not None and len(s) >= 2 and s[0] == '"' and s[-1] == '"':
        return s[1:-1].replace('""', '"')
    return s


def repair_payloads(d):
    return {(r["file_path"], r["line_no"], unquote(r["line"])) for r in lines(d)}


def _prepared(d):
    for r in lines(d):
        t = r["line"]
        if t.startswith("﻿"):
            t = t[1:]
        if t.endswith("\r"):
            t = t[:-1]
        t = unquote(t)
        if re.fullmatch(r"[ \t\n\x0b\x0c\r]*", t):
            continue
        yield r, t


def ingest_landed_files(d):
    out = set()
    for r, t in _prepared(d):
        outcome, fields, count = P.classify(t)
        if outcome == "accepted":
            out.add((r["file_path"], r["line_no"], fields["timestamp"], fields["serverId"], fields["location"], count))
    return out


def landed_line_rejects(d):
    out = set()
    for r, t in _prepared(d):
        outcome = P.classify(t)[0]
        if outcome != "accepted":
            out.add((r["file_path"], r["line_no"], outcome, t))
    return out


def landed_file_duplicates(d):
    files = defaultdict(dict)
    for r in lines(d):
        files[r["file_path"]][r["line_no"]] = r["line"]
    sig = defaultdict(list)
    for p, content in files.items():
        sig[tuple(sorted(content.items()))].append(p)
    out = set()
    for paths in sig.values():
        paths = sorted(paths)
        for p in paths[1:]:
            out.add((p, paths[0], len(files[p])))
    return out


def _tsv_fields(text):
    """Seven fields as the exporter writes them, read character by character; None for anything else."""
    fields, i = [], 0
    while True:
        quoted, field = text[i:i + 1] == '"', ""
        if quoted:
            i += 1
            while True:
                if i >= len(text):
                    return None
                if text[i] == '"':
                    if text[i + 1:i + 2] != '"':
                        i += 1
                        break
                    i += 1
                field += text[i]
                i += 1
        else:
            while i < len(text) and text[i] not in '\t\r\n"':
                field += text[i]
                i += 1
        fields.append(field or None)
        if i == len(text):
            return fields if len(fields) == 7 else None
        if text[i] != "\t":
            return None
        i += 1


def _reading(text):
    """The seven values of a text that holds a reading, else None."""
    count = lambda t: int(t) if t is not None and re.fullmatch("[+-]?[0-9]+", t) and -2 ** 63 <= int(t) < 2 ** 63 else None
    if text is None:
        return None
    fields = P.field_texts(text)
    values = list(fields.values()) if fields is not None else _tsv_fields(text)
    if values is None or count(values[6]) is None:
        return None
    return (values[0], values[1], *map(count, values[2:5]), values[5], count(values[6]))


def telemetry_history(d):
    topic = Counter(_reading(unquote(m["payload"])) for m in messages(d) if m["payload"] is not None)
    files = Counter(_reading(t) for _, t in _prepared(d))
    return {(*r, parse_event_time(r[0]), topic[r], files[r]) for r in {*topic, *files} if r is not None}


def fleet_capacity_hourly(d):
    rows = [(naive(r["collected_at"]), r) for r in readings(d) if r["server_id"] is not None and r["collected_at"] is not None]
    hour, out = min(ts for ts, _ in rows).replace(minute=0, second=0, microsecond=0), []
    while hour <= max(ts for ts, _ in rows):
        current = [(ts, r) for ts, r in rows if hour - dt.timedelta(hours=24) < ts <= hour]
        sums = []
        for name, high in (("cpu_core", 63), ("mem_free", 127), ("disk_free", 9999)):
            last = {}
            for ts, r in current:
                if r[name] is not None and 0 <= r[name] <= high:
                    last[r["server_id"]] = max(last.get(r["server_id"], (ts, -r[name])), (ts, -r[name]))
            sums.append(-sum(v for _, v in last.values()) if last else None)
        if current:
            out.append((hour, len({r["server_id"] for _, r in current}), *sums))
        hour += dt.timedelta(hours=1)
    return out


def resend_lost_readings(d):
    arrived = {tuple(m["fields"][n] for n in WIRE) for m in messages(d) if m["outcome"] != "malformed_json"}
    servers, lost = {r["reading_id"]: r["server_id"] for r in readings(d)}, defaultdict(list)
    for reading_id, payload in encode_json(d):
        if tuple(P.field_texts(payload)[n] for n in WIRE) not in arrived:
            lost[payload].append(reading_id)
    return [(payload, servers[min(ids)], min(ids), len(ids)) for payload, ids in lost.items()]


def alarm_pages(alerts, quiet_s=3600):
    """Alerts in order of arrival, less those that follow their server's last page too soon, with how many those were."""
    last, held, pages = {}, Counter(), []
    for alert in sorted(alerts, key=lambda r: (naive(r[4]), r[1], r[2])):
        server, ts = alert[3], naive(alert[4])
        if server in last and ts - last[server] < dt.timedelta(seconds=quiet_s):
            held[server] += 1
        else:
            pages.append((*alert, held[server]))
            last[server], held[server] = ts, 0
    return pages

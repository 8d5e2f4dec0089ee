"""Sequential models: plain Python walks over the rows in arrival
order, written for clarity, not speed. The Spark jobs must agree with them."""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

PLAIN = re.compile(r"[+-]?[0-9]+\Z")


def rows(data_dir: str, name: str) -> list[dict]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    out = table.to_pylist()
    for r in out:
        a = r.get("arrived")
        if a is not None:
            a = a if a.tzinfo is not None else a.replace(tzinfo=timezone.utc)
            r["arrived_us"] = (a - EPOCH) // timedelta(microseconds=1)
    return sorted(out, key=lambda r: r["seq"])


def java_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def readings(data_dir: str) -> list[dict]:
    out = []
    for r in rows(data_dir, "sensor_feed"):
        p = r["line"].split(",")
        if len(p) < 3 or p[0] == "" or not PLAIN.match(p[1]) or not PLAIN.match(p[2]):
            continue
        ts, vc = int(p[1]), int(p[2])
        if not (-2**63 <= ts < 2**63 and -2**31 <= vc < 2**31):
            continue
        out.append({"seq": r["seq"], "t": r["arrived_us"], "id": p[0], "ts": ts, "vc": vc})
    return out


def tokens(data_dir: str) -> list[tuple]:
    return [(r["seq"], i + 1, w, r["arrived_us"])
            for r in rows(data_dir, "text_lines") for i, w in enumerate(java_split(r["line"]))]


def word_running(data_dir: str) -> set[tuple]:
    seen: Counter = Counter()
    out = set()
    for seq, pos, w, _ in tokens(data_dir):
        seen[w] += 1
        out.add((seq, pos, w, seen[w]))
    return out


def merge_intervals(items: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Merge [start, end) intervals that overlap or touch: (start, end, n)."""
    out: list[list[int]] = []
    for s, e in sorted(items):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += 1
        else:
            out.append([s, e, 1])
    return [tuple(x) for x in out]


def word_sessions(data_dir: str, gap_us: int) -> set[tuple]:
    per: dict[str, list] = defaultdict(list)
    for _, _, w, t in tokens(data_dir):
        per[w].append((t, t + gap_us))
    return {(w, s, e, n) for w, items in per.items() for s, e, n in merge_intervals(items)}


def word_cumulative(data_dir: str, size_us: int) -> set[tuple]:
    counts: Counter = Counter()
    for _, _, w, t in tokens(data_dir):
        counts[(w, t - t % size_us)] += 1
    total = 0
    out = set()
    for (w, start), n in sorted(counts.items(), key=lambda kv: (kv[0][1], kv[0][0].encode())):
        total += n
        out.add((w, start, start + size_us, n, total))
    return out


def watermark_audit(data_dir: str, delay: int = 3) -> set[tuple]:
    m = None
    out = set()
    for r in readings(data_dir):
        m = r["ts"] if m is None else max(m, r["ts"])
        out.add((r["seq"], r["id"], r["ts"], m * 1000 - delay * 1000 - 1, m - r["ts"]))
    return out


def kept_windows(data_dir: str, size: int, slide: int, delay: int) -> set[tuple]:
    p = None
    counts: Counter = Counter()
    for r in readings(data_dir):
        last = r["ts"] - r["ts"] % slide
        s = last - (size - slide) if size > slide else last
        while s <= last:
            if p is None or p < s + size + delay:
                counts[(r["id"], s)] += 1
            s += slide
        p = r["ts"] if p is None else max(p, r["ts"])
    return {(i, s, s + size, n) for (i, s), n in counts.items()}


def event_sessions(data_dir: str, gap: int = 3) -> set[tuple]:
    per: dict[str, list] = defaultdict(list)
    for r in readings(data_dir):
        per[r["id"]].append((r["ts"], r["vc"]))
    out = set()
    for i, items in per.items():
        items.sort()
        cur = None
        for ts, vc in items:
            if cur and ts <= cur[1]:
                cur[1] = ts + gap
                cur[2] += 1
                cur[3] = max(cur[3], vc)
            else:
                if cur:
                    out.add((i, *cur))
                cur = [ts, ts + gap, 1, vc]
        out.add((i, *cur))
    return out


def dynamic_sessions(data_dir: str) -> set[tuple]:
    per: dict[str, list] = defaultdict(list)
    for r in readings(data_dir):
        if r["vc"] > 0:
            per[r["id"]].append((r["t"], r["t"] + r["vc"] * 1_000_000))
    return {(i, s, e, n) for i, items in per.items() for s, e, n in merge_intervals(items)}


def count_windows(data_dir: str, size: int = 5, slide: int = 2) -> tuple[set, set]:
    per: dict[str, list] = defaultdict(list)
    for r in readings(data_dir):
        per[r["id"]].append(r)
    tumbling, sliding = set(), set()
    for i, rs in per.items():
        for b in range(len(rs) // size):
            block = rs[b * size:(b + 1) * size]
            tumbling.add((i, b + 1, block[0]["seq"], block[0]["ts"], sum(x["vc"] for x in block)))
        for k in range(slide, len(rs) + 1, slide):
            rng = rs[max(0, k - size):k]
            sliding.add((i, k, rng[0]["ts"], sum(x["vc"] for x in rng)))
    return tumbling, sliding


def lateness(data_dir: str, size: int = 5, delay: int = 3, allowed: int = 3) -> tuple[set, set]:
    """Firing log and too-late rows, simulating the watermark after each row."""
    m = None
    on_time: Counter = Counter()
    late: Counter = Counter()
    pending: list = []           # heap of (threshold, id, start) awaiting first firing
    fired: set = set()
    firings, too_late = set(), set()
    for r in readings(data_dir):
        start = r["ts"] - r["ts"] % size
        end = start + size
        key = (r["id"], start)
        if m is None or m < end + delay:
            if on_time[key] == 0:
                heapq.heappush(pending, (end + delay, r["id"], start))
            on_time[key] += 1
        elif m < end + delay + allowed:
            late[key] += 1
            firings.add((r["id"], start, end, r["seq"], "late", on_time[key] + late[key]))
        else:
            too_late.add((r["seq"], r["id"], r["ts"], r["vc"]))
        m = r["ts"] if m is None else max(m, r["ts"])
        while pending and pending[0][0] <= m:
            _, i, s = heapq.heappop(pending)
            if (i, s) not in fired:
                fired.add((i, s))
                firings.add((i, s, s + size, r["seq"], "on_time", on_time[(i, s)]))
    return firings, too_late


def event_timers(data_dir: str, after: int = 5, delay: int = 3) -> set[tuple]:
    rs = readings(data_dir)
    if not rs:
        return set()
    m = max(r["ts"] for r in rs)
    return {(r["id"], r["ts"] + after) for r in rs if (r["ts"] + after) * 1000 <= m * 1000 - delay * 1000 - 1}


def processing_timers(data_dir: str, after_us: int = 5_000_000) -> set[tuple]:
    c = Counter((r["id"], r["t"] - r["t"] % 1000 + after_us) for r in readings(data_dir))
    return {(i, t, n) for (i, t), n in c.items()}


def rising_alerts(data_dir: str, delay_us: int = 5_000_000) -> set[tuple]:
    state: dict[str, list] = {}
    out = set()
    for r in readings(data_dir):
        st = state.setdefault(r["id"], [None, None, None])  # last, deadline, armed seq
        if st[1] is not None and st[1] <= r["t"]:
            out.add((r["id"], st[1], st[2]))
            st[1] = st[2] = None
        if st[0] is None or r["vc"] > st[0]:
            if st[1] is None:
                st[1], st[2] = r["t"] + delay_us, r["seq"]
        else:
            st[1] = st[2] = None
        st[0] = r["vc"]
    for i, st in state.items():
        if st[1] is not None:
            out.add((i, st[1], st[2]))
    return out


def usable(tx) -> bool:
    return tx is not None and tx.strip(" ") != ""


def match_once(data_dir: str) -> tuple[set, set]:
    """Pairs (tx_id, order_id, order_seq, receipt_seq, pay_channel, pay_time,
    receipt_time) and pending rows (side, tx_id, seq, event_time)."""
    merged = [(r["seq"], 0, r) for r in rows(data_dir, "order_log") if usable(r["tx_id"])]
    merged += [(r["seq"], 1, r) for r in rows(data_dir, "receipt_log") if usable(r["tx_id"])]
    merged.sort(key=lambda x: (x[0], x[1]))
    waiting: dict[str, tuple] = {}
    pairs = set()
    for seq, side, r in merged:
        w = waiting.get(r["tx_id"])
        if w is not None and w[1] != side:
            o, rc = (w[2], r) if side == 1 else (r, w[2])
            pairs.add((r["tx_id"], o["order_id"], o["seq"], rc["seq"], rc["pay_channel"],
                       o["event_time"], rc["event_time"]))
            del waiting[r["tx_id"]]
        else:
            waiting[r["tx_id"]] = (seq, side, r)
    pending = {("order" if side == 0 else "receipt", tx, seq, r["event_time"])
               for tx, (seq, side, r) in waiting.items()}
    return pairs, pending

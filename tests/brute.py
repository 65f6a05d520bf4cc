"""Brute-force versions of the statistics, written directly from their
definitions in plain Python, for comparison with the Spark plans."""

from __future__ import annotations

from collections import defaultdict

US = 1_000_000
SLIDE = 30 * US
LOOKBACK = 600 * US
ARRIVAL = 660 * US
WATERMARK = 660 * US


def us(ts) -> int:
    from datetime import timezone
    return int(ts.replace(tzinfo=timezone.utc).timestamp()) * US + ts.microsecond if ts.tzinfo is None else \
        int(ts.timestamp()) * US + ts.microsecond


def window_stats(events):
    """{(window_start_us, ip): [n, cats, clicks, views]} over sliding windows."""
    out = defaultdict(lambda: [0, set(), 0, 0])
    for e in events:
        t = e["t"]
        first = (t // SLIDE) * SLIDE
        for k in range(20):
            start = first - k * SLIDE
            assert start <= t < start + LOOKBACK
            g = out[(start, e["ip"])]
            g[0] += 1
            g[1].add(e["cat"])
            g[2] += e["type"] == "click"
            g[3] += e["type"] == "view"
    return {k: (v[0], len(v[1]), v[2], v[3]) for k, v in out.items()}


def trailing_stats(events):
    """{(tick_us, ip): (n, cats, clicks)} for every tick."""
    out = defaultdict(lambda: [0, set(), 0])
    for e in events:
        a = e["a"]
        tau = (a // SLIDE + 1) * SLIDE
        while tau - ARRIVAL <= a:
            if tau - e["t"] < LOOKBACK and a < tau:
                g = out[(tau, e["ip"])]
                g[0] += 1
                g[1].add(e["cat"])
                g[2] += e["type"] == "click"
            tau += SLIDE
    return {k: (v[0], len(v[1]), v[2]) for k, v in out.items()}


def windowed_replay(events):
    """Micro-batches of 30-s arrival slots, as the watermarked stream runs them.

    Returns (final totals per group, emissions as (batch_end, start, ip, n, cats, clicks, views)).
    """
    batches = defaultdict(list)
    for e in events:
        batches[e["a"] // SLIDE].append(e)
    state = defaultdict(lambda: [0, set(), 0, 0])
    max_kept = None
    emissions = []
    for b in sorted(batches):
        now = (b + 1) * SLIDE
        wm = None if max_kept is None else max_kept - WATERMARK
        touched = set()
        batch_max = None
        for e in batches[b]:
            t = e["t"]
            if t >= now:
                continue
            batch_max = t if batch_max is None else max(batch_max, t)
            first = (t // SLIDE) * SLIDE
            for k in range(20):
                start = first - k * SLIDE
                if wm is not None and start + LOOKBACK <= wm:
                    continue
                g = state[(start, e["ip"])]
                g[0] += 1
                g[1].add(e["cat"])
                g[2] += e["type"] == "click"
                g[3] += e["type"] == "view"
                touched.add((start, e["ip"]))
        for key in touched:
            n, cats, c, v = state[key]
            if n > 20 or len(cats) > 5 or (v > 0 and c // v > 5):
                emissions.append((now, key[0], key[1], n, len(cats), c, v))
        if batch_max is not None:
            max_kept = batch_max if max_kept is None else max(max_kept, batch_max)
    final = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in state.items()}
    return final, emissions


def rank(w):
    """Ranking key of a write, nulls lowest."""
    def k(x):
        return (0, 0) if x is None else (1, x)
    return tuple(k(w[c]) for c in ("written_at", "request_count", "window_end", "click_view_ratio",
                                   "categories_count", "ttl_seconds"))


def blocked(writes, t):
    """B(ip, t) for one address's writes (dicts with epoch-µs times)."""
    cur = [w for w in writes if w["written_at"] <= t]
    if not cur:
        return False
    top = max(cur, key=rank)
    return t < top["written_at"] + top["ttl_seconds"] * US


def episodes(writes):
    """Maximal [start, end) intervals of B for one address."""
    points = sorted({w["written_at"] for w in writes} | {w["written_at"] + w["ttl_seconds"] * US for w in writes})
    out = []
    for p, q in zip(points, points[1:]):
        if blocked(writes, p):
            if out and out[-1][1] == p:
                out[-1][1] = q
            else:
                out.append([p, q])
    return [tuple(x) for x in out]

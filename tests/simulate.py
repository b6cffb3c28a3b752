"""Brute-force run-by-run simulation of the loader's metric and membership rules.

Plain Python over collected rows, used only to check the distributed jobs
on small inputs.
"""

from collections import defaultdict


def replay_metrics(snapshot_rows, run_dates):
    """snapshot_rows: dicts of export_snapshot; run_dates: run_id -> date or None."""
    by_run = defaultdict(list)
    for r in snapshot_rows:
        by_run[r["run_id"]].append(r)
    stats = {}
    for run in sorted(set(by_run) | set(run_dates)):
        rows = sorted(by_run.get(run, []), key=lambda r: (r["line_no"], r["sheet_row"]))
        seen, obs = set(), []
        for r in rows:
            k = (r["yt_reel_id"], r["data_date"])
            if k not in seen:
                seen.add(k)
                obs.append(r)
        latest = max((k[1] for k in stats), default=None)
        base = {k[0]: v for k, v in stats.items() if k[1] == latest}
        new = {}
        for r in obs:
            k = (r["yt_reel_id"], r["data_date"])
            if k in stats:
                continue
            b = base.get(r["yt_reel_id"])
            v, lk = r["views"], r["likes"]
            if b is not None:
                new[k] = dict(views=v, likes=lk, comments=r["comments"], er=r["er"],
                              likes_delta=None if lk is None or b["likes"] is None else lk - b["likes"],
                              views_delta=None if v is None or b["views"] is None else v - b["views"],
                              delta_days=(r["data_date"] - latest).days, removed=b["removed"])
            else:
                new[k] = dict(views=v, likes=lk, comments=r["comments"], er=r["er"],
                              likes_delta=lk, views_delta=v, delta_days=0, removed=0)
        stats.update(new)
        rd = run_dates.get(run)
        if rd is None or not stats:
            continue
        top = max(k[1] for k in stats)
        own = {}
        for vid, d in stats:
            own[vid] = max(own.get(vid, d), d)
        carry = {}
        for vid, d in own.items():
            if d < top and (vid, rd) not in stats:
                carry[(vid, rd)] = dict(stats[(vid, d)], likes_delta=0, views_delta=0, removed=1,
                                        delta_days=(rd - d).days)
        stats.update(carry)
    return {k: v for k, v in stats.items()}


def replay_memberships(snapshot_rows, channel_dates):
    """channel_dates: (run_id, channel) -> earliest file date of its loaded files."""
    by_run = defaultdict(list)
    for r in snapshot_rows:
        by_run[r["run_id"]].append(r)
    table = {}
    for run in sorted(by_run):
        rows = by_run[run]
        export = defaultdict(dict)
        for r in sorted(rows, key=lambda r: r["line_no"]):
            export[r["yt_channel_id"]].setdefault(r["yt_reel_id"], r["data_date"])
        before = dict(table)
        for ch, vids in export.items():
            for v, d in vids.items():
                if (v, ch) not in table:
                    table[(v, ch)] = [d, None]
        close = {}
        for (v, ch) in before:
            if ch in export and v not in export[ch]:
                d = channel_dates[(run, ch)]
                close[v] = d if v not in close else min(close[v], d)
        for (v, ch), row in before.items():
            if v in close and row[1] is None:
                table[(v, ch)][1] = close[v]
    return table

"""A row-by-row Python model of the warehouse refresh, used as a test oracle.

It follows the written rules member by member with plain dictionaries, sharing
no code with the Spark implementation. Surrogate keys are not modelled: versions
are identified by (business key, valid_from), facts by the versions they point at.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq

OPEN = dt.datetime(9999, 12, 31)
MONTHS = ["januari", "februari", "mars", "april", "maj", "juni", "juli", "augusti", "september",
          "oktober", "november", "december"]
DAYS = ["måndag", "tisdag", "onsdag", "torsdag", "fredag", "lördag", "söndag"]
LIMITS = {"customer": {"customer_name": 100, "customer_category_name": 50},
          "salesperson": {"employee_full_name": 50, "employee_last_name": 50},
          "product": {"product_name": 255}}
NOT_NULL = {"customer": ["customer_name"], "salesperson": ["employee_full_name"], "product": ["product_name"]}
DIM_TABLE = {"customer": 1, "salesperson": 2, "product": 3}


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def u16len(s):
    return None if s is None else len(s.rstrip(" ").encode("utf-16-le")) // 2


def payload(key, values):
    out = str(key)
    for v in values:
        out += "|" + ("" if v is None else str(u16len(v))) + ":" + ("" if v is None else v)
    return out


def sha(p):
    return hashlib.sha256(p.encode("utf-16-le")).hexdigest()


def last_name(full):
    return full.rsplit(" ", 1)[1] if " " in full else None


def members(src, k):
    """dim -> {bk: (attrs dict, hash)} at extract k."""
    cats = {r["category_id"]: r["category_name"] for r in src["category_extracts"] if r["extract_no"] == k}
    out = {"customer": {}, "salesperson": {}, "product": {}}
    for r in src["customer_extracts"]:
        if r["extract_no"] == k and r["customer_category_id"] in cats:
            a = {"customer_name": r["customer_name"], "customer_category_name": cats[r["customer_category_id"]]}
            out["customer"][r["customer_id"]] = (a, sha(payload(r["customer_id"], [a["customer_name"], a["customer_category_name"]])))
    for r in src["person_extracts"]:
        if r["extract_no"] == k and r["is_salesperson"] is True:
            a = {"employee_full_name": r["full_name"], "employee_last_name": last_name(r["full_name"])}
            out["salesperson"][r["person_id"]] = (a, sha(payload(r["person_id"], [r["full_name"]])))
    for r in src["stock_item_extracts"]:
        if r["extract_no"] == k:
            a = {"product_name": r["stock_item_name"]}
            out["product"][r["stock_item_id"]] = (a, sha(payload(r["stock_item_id"], [r["stock_item_name"]])))
    return out


def bad_attrs(dim, attrs):
    for c in NOT_NULL[dim]:
        if attrs.get(c) is None:
            return True
    return any(attrs.get(c) is not None and u16len(attrs[c]) > n for c, n in LIMITS[dim].items())


def calendar_row(d):
    jan1 = dt.date(d.year, 1, 1)
    week = (d.timetuple().tm_yday - 1 + jan1.weekday()) // 7 + 1
    q = (d.month - 1) // 3 + 1
    return {"date_key": d.year * 10000 + d.month * 100 + d.day, "date": d, "year": d.year, "month": d.month,
            "month_name": MONTHS[d.month - 1], "weekday": d.weekday() + 1, "weekday_name": DAYS[d.weekday()],
            "week": week, "day": d.day, "quarter_number": q, "quarter_name": f"Q{q}"}


def add_year(d):
    try:
        return d.replace(year=d.year + 1)
    except ValueError:
        return d.replace(year=d.year + 1, day=28)


class Model:
    def __init__(self, folder: str):
        names = ["category_extracts", "customer_extracts", "person_extracts", "stock_item_extracts",
                 "order_headers", "order_line_versions"]
        self.src = {n: rows(folder, n) for n in names}
        times = defaultdict(list)
        for n in names[:4]:
            for r in self.src[n]:
                times[r["extract_no"]].append(r["extracted_at"])
        self.times = {k: min(v) for k, v in sorted(times.items())}
        self.versions = {d: [] for d in DIM_TABLE}   # dicts with bk, attrs, valid_from, valid_to
        self.log = {d: {} for d in DIM_TABLE}        # bk -> [hash, time]
        self.dates = {}
        self.facts = {}                              # order_line_id -> fact dict
        self.report = []
        self.events = defaultdict(set)               # job name -> set of rows

    def current(self, dim):
        return {v["bk"]: v for v in self.versions[dim] if v["valid_to"] == OPEN}

    def refresh(self, k):
        ts = self.times[k]
        mem = members(self.src, k)
        # update
        plan, bad = {}, False
        for dim in DIM_TABLE:
            cur, log = self.current(dim), self.log[dim]
            any_ver = {v["bk"] for v in self.versions[dim]}
            keys = set(mem[dim]) | set(cur) | set(log)
            p = []
            for bk in keys:
                ins, logged, has_cur = bk in mem[dim], bk in log, bk in cur
                differs = ins and logged and log[bk][0] != mem[dim][bk][1]
                close = has_cur and (differs or not ins)
                opn = ins and logged and (differs or not has_cur)
                p.append((bk, close, opn, differs, ins, has_cur))
                label = ("new" if ins and not logged and bk not in any_ver else
                         "unchanged" if ins and logged and has_cur and not differs else
                         "changed" if ins and logged and has_cur and differs else
                         "restored" if ins and logged and not has_cur else
                         "deleted" if not ins and has_cur else None)
                if label:
                    self.events["member_change_labels"].add((k, dim, bk, label))
                if opn and bad_attrs(dim, mem[dim][bk][0]):
                    bad = True
            plan[dim] = p
        opened = closed = 0
        if not bad:
            for dim, p in plan.items():
                cur = self.current(dim)
                for bk, close, opn, differs, ins, has_cur in p:
                    if close:
                        cur[bk]["valid_to"] = ts
                        closed += 1
                        job = "expired_changed_versions" if differs else "expired_missing_members"
                        self.events[job].add((k, dim, bk))
                    if opn:
                        self.versions[dim].append({"bk": bk, **mem[dim][bk][0], "valid_from": ts, "valid_to": OPEN})
                        opened += 1
                        self.events["reopened_versions"].add((k, dim, bk, "changed" if has_cur else "restored"))
                    if differs:
                        self.log[dim][bk] = [mem[dim][bk][1], ts]
                        self.events["history_log_writes"].add((k, DIM_TABLE[dim], bk, "overwrite", mem[dim][bk][1], ts))
        update_ok = not bad
        populate_ok, facts_loaded, dates_added = False, 0, 0
        if update_ok:
            populate_ok = True
            new = {}
            for dim in DIM_TABLE:
                any_ver = {v["bk"] for v in self.versions[dim]}
                new[dim] = [bk for bk in mem[dim] if bk not in self.log[dim] and bk not in any_ver]
                if any(bad_attrs(dim, mem[dim][bk][0]) for bk in new[dim]):
                    populate_ok = False
            if populate_ok:
                state = (dict(self.dates), {d: [dict(v) for v in self.versions[d]] for d in DIM_TABLE},
                         {d: dict(self.log[d]) for d in DIM_TABLE})
                for dim in DIM_TABLE:
                    for bk in new[dim]:
                        self.versions[dim].append({"bk": bk, **mem[dim][bk][0], "valid_from": ts, "valid_to": OPEN})
                        self.log[dim][bk] = [mem[dim][bk][1], ts]
                        opened += 1
                        self.events["new_member_versions"].add((k, dim, bk))
                        self.events["history_log_writes"].add((k, DIM_TABLE[dim], bk, "insert", mem[dim][bk][1], ts))
                headers = {}
                for r in self.src["order_headers"]:
                    if r["extract_no"] <= k:
                        headers[r["order_id"]] = r
                if headers:
                    lo = min(h["order_date"] for h in headers.values())
                    hi = add_year(max(h["order_date"] for h in headers.values()))
                    d = lo
                    while d <= hi:
                        if d not in self.dates:
                            self.dates[d] = calendar_row(d)
                            dates_added += 1
                            self.events["calendar_additions_per_extract"].add((d, k))
                        d += dt.timedelta(days=1)
                latest = {}
                for r in self.src["order_line_versions"]:
                    if r["extract_no"] <= k:
                        old = latest.get(r["order_line_id"])
                        if old is None or r["extract_no"] > old["extract_no"]:
                            latest[r["order_line_id"]] = r
                cur = {d: self.current(d) for d in DIM_TABLE}
                waiting = defaultdict(int)
                for lid, line in latest.items():
                    if lid in self.facts:
                        continue
                    h = headers.get(line["order_id"])
                    if h is None:
                        waiting["no_header"] += 1
                        continue
                    c, s, p = (cur["customer"].get(h["customer_id"]), cur["salesperson"].get(h["salesperson_person_id"]),
                               cur["product"].get(line["stock_item_id"]))
                    if c is None or s is None or p is None:
                        waiting["customer" if c is None else "salesperson" if s is None else "product"] += 1
                        continue
                    od = h["order_date"]
                    self.facts[lid] = {"order_line_id": lid, "customer": (c["bk"], c["valid_from"]),
                                       "salesperson": (s["bk"], s["valid_from"]), "product": (p["bk"], p["valid_from"]),
                                       "date_key": od.year * 10000 + od.month * 100 + od.day,
                                       "quantity": line["quantity"], "unit_price": line["unit_price"],
                                       "sales": line["quantity"] * line["unit_price"], "loaded_extract_no": k}
                    facts_loaded += 1
                for reason, n in waiting.items():
                    self.events["pending_line_backlog"].add((k, reason, n))
        self.report.append({"extract_no": k, "update_ok": update_ok, "populate_ok": populate_ok,
                            "versions_opened": opened, "versions_closed": closed,
                            "facts_loaded": facts_loaded, "dates_added": dates_added})

    def replay(self):
        for k in self.times:
            self.refresh(k)
        return self

    def skipped_lines(self):
        """Latest lines without a fact, with the first reason that blocks each."""
        headers = {r["order_id"]: r for r in self.src["order_headers"]}
        latest = {}
        for r in self.src["order_line_versions"]:
            old = latest.get(r["order_line_id"])
            if old is None or r["extract_no"] > old["extract_no"]:
                latest[r["order_line_id"]] = r
        cur = {d: self.current(d) for d in DIM_TABLE}
        out = set()
        for lid, line in latest.items():
            if lid in self.facts:
                continue
            h = headers.get(line["order_id"])
            reason = ("no_header" if h is None else
                      "customer" if h["customer_id"] not in cur["customer"] else
                      "salesperson" if h["salesperson_person_id"] not in cur["salesperson"] else
                      "product" if line["stock_item_id"] not in cur["product"] else None)
            out.add((lid, reason))
        return out

"""Record-at-a-time models of the jobs, written from their definitions in
plain Python.  They are slow and simple on purpose: the tests compare every
Spark job with them on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

BLANKS = "[ \t\n\x0b\x0c\r]+"
INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")
TERM = regex.compile(r"(?i)(?<![\p{L}\p{N}_])covid\-19(?![\p{L}\p{N}_])")
LOG_TABLES = ["txn_records", "word_lines", "colour_lines", "profile_changes", "purchase_records", "post_records"]
I64 = (-(2 ** 63), 2 ** 63 - 1)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(r)
    return out


def order_key(r):
    return (r["timestamp"], r["partition"], r["offset"])


def text(b):
    return None if b is None else b.decode("utf-8", "replace")


def words(line):
    if line is None:
        return []
    stripped = re.sub(BLANKS + r"\Z", "", line)
    if stripped == "" and line != "":
        return []
    return re.split(BLANKS, stripped)


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated field")
    return dict(pairs)


def parse_object(b):
    """A JSON object without repeated names at any depth, else None."""
    if b is None:
        return None
    try:
        s = b.decode("utf-8")
        v = json.loads(s, object_pairs_hook=_no_dups, parse_constant=_reject)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def _reject(_):
    raise ValueError("constant")


def whole_number(v, lo=I64[0], hi=I64[1]):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if lo <= v <= hi else None
    if isinstance(v, str) and INTEGER_TEXT.fullmatch(v):
        n = int(v)
        return n if lo <= n <= hi else None
    return None


def followers(doc):
    if doc is None:
        return 0
    user = doc.get("user")
    if not isinstance(user, dict):
        return 0
    v = user.get("followers_count")
    if isinstance(v, bool) or v is None:
        return 0
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return math.trunc(v)
    if isinstance(v, str) and INTEGER_TEXT.fullmatch(v):
        return int(v)
    return 0


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def int32_key(b):
    if b is None or len(b) != 4:
        return None
    return int.from_bytes(b, "big", signed=True)


# ------------------------------------------------------------------ words

def tokenize_lines(folder):
    out = []
    for r in distinct(load(folder, "word_lines")):
        line = text(r["value"])
        for i, w in enumerate(words(None if line is None else line.lower())):
            out.append((r["partition"], r["offset"], i, w))
    return out


def word_count(folder):
    return sorted(Counter(t[3] for t in tokenize_lines(folder)).items())


# ------------------------------------------------------------------ colours

def colour_pairs(folder, before=None):
    out = []
    for r in distinct(load(folder, "colour_lines")):
        if before is not None and r["timestamp"] >= before:
            continue
        line = text(r["value"])
        if line is None:
            continue
        fields = re.sub(r",+\Z", "", line.lower()).split(",")
        if len(fields) == 2:
            out.append((r["partition"], r["offset"], r["timestamp"], fields[0], fields[1]))
    return sorted(out, key=lambda p: (p[2], p[0], p[1]))


def preference_count(folder, before=None):
    current = {}
    for p in colour_pairs(folder, before):
        current[p[3]] = p[4]
    return sorted(Counter(current.values()).items())


def preference_changelog(folder):
    current, counts, out = {}, Counter(), []
    for part, off, ts, user, colour in colour_pairs(folder):
        if user in current:
            old = current[user]
            counts[old] -= 1
            out.append((part, off, 0, old, counts[old], ts))
        current[user] = colour
        counts[colour] += 1
        out.append((part, off, 1, colour, counts[colour], ts))
    return out


def colour_switches(folder):
    per = {}
    for part, off, ts, user, colour in colour_pairs(folder):
        s = per.setdefault(user, {"lines": 0, "switches": 0, "colour": None, "first": ts, "last": ts})
        if s["lines"] and s["colour"] != colour:
            s["switches"] += 1
        s["lines"] += 1
        s["colour"] = colour
        s["first"] = min(s["first"], ts)
        s["last"] = max(s["last"], ts)
    return sorted((u, s["lines"], s["switches"], s["colour"], s["first"], s["last"]) for u, s in per.items())


def colour_daily_moves(folder):
    agg = {}
    for part, off, step, colour, count, ts in preference_changelog(folder):
        k = (ts.date(), colour)
        a = agg.setdefault(k, [0, 0, None])
        a[0 if step == 1 else 1] += 1
        a[2] = count
    return sorted((d, c, g, l, g - l, e) for (d, c), (g, l, e) in agg.items())


# ------------------------------------------------------------------ transactions

def classify(r):
    acct = int32_key(r["key"])
    if acct is None:
        return "key", None
    doc = parse_object(r["value"])
    if doc is None:
        return "json", None
    if "name" not in doc or "timestamp" not in doc:
        return "field", None
    amount = whole_number(doc.get("amount")) if "amount" in doc else None
    if amount is None:
        return "amount", None
    acct_no = whole_number(doc.get("accountNo"), -(2 ** 31), 2 ** 31 - 1)
    if isinstance(doc.get("accountNo"), str):
        acct_no = None
    return None, dict(partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"], account=acct,
                      account_no=acct_no, name=as_text(doc.get("name")), amount=amount,
                      event_time=as_text(doc.get("timestamp")))


def valid_transactions(folder, before=None, after=None):
    out = []
    for r in distinct(load(folder, "txn_records")):
        if before is not None and r["timestamp"] >= before:
            continue
        if after is not None and r["timestamp"] < after:
            continue
        reason, t = classify(r)
        if reason is None:
            out.append(t)
    return sorted(out, key=order_key)


def transaction_rejects(folder):
    out = []
    for r in distinct(load(folder, "txn_records")):
        reason, _ = classify(r)
        if reason:
            out.append((r["partition"], r["offset"], reason, r["key"], r["value"]))
    return sorted(out)


def account_balance(folder, before=None):
    acc = {}
    for t in valid_transactions(folder, before):
        a = acc.setdefault(t["account"], [0, 0, None, None])
        a[0] += 1
        a[1] += t["amount"]
        a[2], a[3] = t["name"], t["event_time"]
    return sorted((k, c, n, b, ts) for k, (c, b, n, ts) in acc.items())


def running_balance(folder):
    acc, out = defaultdict(lambda: [0, 0]), []
    for t in valid_transactions(folder):
        a = acc[t["account"]]
        a[0] += 1
        a[1] += t["amount"]
        out.append((t["partition"], t["offset"], t["account"], t["amount"], a[0], a[1], t["timestamp"]))
    return out


def overdrawn_accounts(folder):
    per = {}
    for part, off, acct, amount, count, bal, ts in running_balance(folder):
        if bal < 0:
            p = per.setdefault(acct, [part, off, ts, bal, 0])
            p[3] = min(p[3], bal)
            p[4] += 1
    return sorted((a, *v) for a, v in per.items())


INSTANT = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z")


def parse_instant(s):
    if s is None:
        return None
    m = INSTANT.fullmatch(s)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int((m.group(2) or "").ljust(6, "0")[:6])
    return base + dt.timedelta(microseconds=micros)


def late_payload_transactions(folder):
    prev, out = {}, []
    for t in valid_transactions(folder):
        cur = parse_instant(t["event_time"])
        acct = t["account"]
        if acct in prev:
            p = prev[acct]
            if p is not None and cur is not None and cur < p:
                behind = (p - cur) // dt.timedelta(milliseconds=1)
                out.append((t["partition"], t["offset"], acct, cur, p, behind))
        prev[acct] = cur
    return sorted(out)


def name_changes(folder):
    prev, out = {}, []
    for t in valid_transactions(folder):
        acct = t["account"]
        if acct in prev and prev[acct] != t["name"]:
            out.append((t["partition"], t["offset"], acct, prev[acct], t["name"]))
        prev[acct] = t["name"]
    return sorted(out)


def account_key_mismatch(folder):
    return sorted((t["partition"], t["offset"], t["account"], t["account_no"]) for t in valid_transactions(folder)
                  if t["account_no"] is None or t["account_no"] != t["account"])


def daily_account_totals(folder):
    agg = {}
    for t in valid_transactions(folder):
        a = agg.setdefault((t["account"], t["timestamp"].date()), [0, 0, 0])
        a[0] += 1
        if t["amount"] > 0:
            a[1] += t["amount"]
        if t["amount"] < 0:
            a[2] += t["amount"]
    return sorted((k[0], k[1], c, d, w, d + w) for k, (c, d, w) in agg.items())


def top_accounts_by_turnover(folder, n=100):
    agg = {}
    for t in valid_transactions(folder):
        a = agg.setdefault(t["account"], [0, 0, 0])
        a[0] += abs(t["amount"])
        a[1] += 1
        a[2] += t["amount"]
    ranked = sorted(agg.items(), key=lambda kv: (-kv[1][0], kv[0]))[:n]
    return [(i + 1, k, *v) for i, (k, v) in enumerate(ranked)]


def encode_balance(row):
    acct, count, name, bal, ts = row
    key = (acct & 0xFFFFFFFF).to_bytes(4, "big")
    value = json.dumps({"count": count, "name": name, "balance": bal, "timestamp": ts},
                       separators=(",", ":"), ensure_ascii=False).encode("utf-8")
    return acct, key, value


# ------------------------------------------------------------------ profiles and purchases

def keyed(folder, name):
    rows = []
    for r in distinct(load(folder, name)):
        rows.append(dict(r, user=text(r["key"]), text=text(r["value"])))
    return rows


def latest_profiles(folder, before=None):
    last = {}
    for r in sorted(keyed(folder, "profile_changes"), key=order_key):
        if r["user"] is None or (before is not None and r["timestamp"] >= before):
            continue
        last[r["user"]] = r
    return sorted((u, r["text"], r["partition"], r["offset"], r["timestamp"]) for u, r in last.items()
                  if r["text"] is not None)


def deleted_users(folder):
    last, versions = {}, Counter()
    for r in sorted(keyed(folder, "profile_changes"), key=order_key):
        if r["user"] is None:
            continue
        last[r["user"]] = r
        if r["text"] is not None:
            versions[r["user"]] += 1
    return sorted((u, r["timestamp"], r["partition"], r["offset"], versions[u]) for u, r in last.items()
                  if r["text"] is None)


def profile_activity(folder):
    per = {}
    for r in sorted(keyed(folder, "profile_changes"), key=order_key):
        if r["user"] is None:
            continue
        s = per.setdefault(r["user"], dict(updates=0, deletes=0, repeats=0, first=r["timestamp"],
                                           last=r["timestamp"], prev=None, has_prev=False, live=None))
        if r["value"] is None:
            s["deletes"] += 1
        else:
            s["updates"] += 1
            if s["has_prev"] and s["prev"] is not None and s["prev"] == r["value"]:
                s["repeats"] += 1
        s["first"] = min(s["first"], r["timestamp"])
        s["last"] = max(s["last"], r["timestamp"])
        s["prev"], s["has_prev"], s["live"] = r["value"], True, r["value"] is not None
    return sorted((u, s["updates"], s["deletes"], s["repeats"], s["first"], s["last"], s["live"])
                  for u, s in per.items())


def purchase_rows(folder):
    return [r for r in keyed(folder, "purchase_records") if r["user"] is not None and r["text"] is not None]


def joined(profile, purchase):
    if profile is None:
        return " Purchase Details: " + purchase
    return "User Details: " + profile + " Purchase Details: " + purchase


def enrich_left(folder, with_state=False):
    events = [(r["timestamp"], 0, r["partition"], r["offset"], r) for r in keyed(folder, "profile_changes")
              if r["user"] is not None]
    events += [(r["timestamp"], 1, r["partition"], r["offset"], r) for r in purchase_rows(folder)]
    events.sort(key=lambda e: e[:4])
    state, out = {}, []
    for ts, side, part, off, r in events:
        if side == 0:
            state[r["user"]] = ("set", r["text"])
        else:
            st = state.get(r["user"])
            profile = st[1] if st else None
            row = (part, off, r["user"], r["text"], profile, joined(profile, r["text"]))
            out.append((row, st) if with_state else row)
    return out if with_state else sorted(out)


def snapshot_join(folder, inner):
    final = {u: p for u, p, *_ in latest_profiles(folder)}
    out = []
    for r in purchase_rows(folder):
        p = final.get(r["user"])
        if inner and p is None:
            continue
        out.append((r["partition"], r["offset"], r["user"], r["text"], p, joined(p, r["text"])))
    return sorted(out)


def enrichment_misses(folder):
    has = set(r["user"] for r in keyed(folder, "profile_changes") if r["user"] is not None and r["value"] is not None)
    per = {}
    for row, st in enrich_left(folder, with_state=True):
        s = per.setdefault(row[2], [0, 0, 0, 0])
        s[0] += 1
        if st is None:
            s[1] += 1
            s[2] += 1
        elif st[1] is None:
            s[1] += 1
            s[3] += 1
    return sorted((u, *v, 0 if u in has else 1) for u, v in per.items())


def purchases_per_user(folder):
    return sorted(Counter(r["user"] for r in purchase_rows(folder)).items())


ITEM = re.compile(r"(.*) \(([0-9]+)\)", re.S)


def item_totals(folder):
    agg = {}
    for r in purchase_rows(folder):
        m = ITEM.fullmatch(r["text"])
        if not m:
            continue
        a = agg.setdefault(m.group(1), [0, 0, set()])
        a[0] += 1
        a[1] += int(m.group(2))
        a[2].add(r["user"])
    return sorted((k, a[0], a[1], len(a[2])) for k, a in agg.items())


# ------------------------------------------------------------------ posts

def post_rows(folder, dedup=True):
    rows = load(folder, "post_records")
    out = []
    for r in (distinct(rows) if dedup else rows):
        doc = parse_object(r["value"])
        txt = doc.get("text") if doc else None
        txt = as_text(txt)
        user = doc.get("user") if doc else None
        out.append(dict(r, doc=doc, value_text=text(r["value"]), text=txt,
                        id_str=as_text(doc.get("id_str")) if doc else None,
                        author=as_text(user.get("id_str")) if isinstance(user, dict) else None,
                        screen_name=as_text(user.get("screen_name")) if isinstance(user, dict) else None,
                        followers=followers(doc), tracked=bool(txt is not None and TERM.search(txt))))
    return out


def filter_followers(folder):
    return sorted((r["partition"], r["offset"], r["followers"], r["value_text"]) for r in post_rows(folder)
                  if r["followers"] > 10000)


def filter_terms(folder):
    return sorted((r["partition"], r["offset"], r["text"], r["value_text"]) for r in post_rows(folder) if r["tracked"])


def popular_posts(folder):
    return sorted((r["partition"], r["offset"], r["value_text"]) for r in post_rows(folder)
                  if r["tracked"] and r["followers"] > 10000)


def flatten_hashtags(folder):
    out = []
    for r in post_rows(folder):
        doc = r["doc"]
        if doc is None:
            continue
        ents = doc.get("entities")
        ents = ents if isinstance(ents, dict) else {}
        tags = []
        for kind, arr_name, fld in (("hashtag", "hashtags", "text"), ("mention", "user_mentions", "screen_name")):
            arr = ents.get(arr_name)
            if isinstance(arr, list):
                for e in arr:
                    if isinstance(e, dict) and e.get(fld) is not None:
                        tags.append((kind, as_text(e.get(fld))))
        for i, (kind, tag) in enumerate(tags):
            out.append((r["partition"], r["offset"], i, kind, tag))
    return sorted(out)


def hashtag_counts(folder):
    last = {}
    for r in sorted(post_rows(folder), key=order_key):
        if r["doc"] is None:
            continue
        k = ("id", r["id_str"]) if r["id_str"] is not None else ("pos", r["partition"], r["offset"])
        last[k] = r
    agg = {}
    for r in last.values():
        ents = r["doc"].get("entities")
        arr = ents.get("hashtags") if isinstance(ents, dict) else None
        tags = set()
        if isinstance(arr, list):
            for e in arr:
                if isinstance(e, dict) and e.get("text") is not None:
                    tags.add(as_text(e["text"]).lower())
        for t in tags:
            a = agg.setdefault(t, [0, set()])
            a[0] += 1
            if r["author"] is not None:
                a[1].add(r["author"])
    return sorted((t, a[0], len(a[1])) for t, a in agg.items())


def author_reach(folder):
    per = {}
    for r in sorted(post_rows(folder), key=order_key):
        if r["doc"] is None or r["author"] is None:
            continue
        s = per.setdefault(r["author"], dict(ids=set(), noid=0, tids=set(), tnoid=0))
        if r["id_str"] is None:
            s["noid"] += 1
            s["tnoid"] += r["tracked"]
        else:
            s["ids"].add(r["id_str"])
            if r["tracked"]:
                s["tids"].add(r["id_str"])
        s["sn"], s["f"] = r["screen_name"], r["followers"]
    return sorted((a, len(s["ids"]) + s["noid"], s["sn"], s["f"], len(s["tids"]) + s["tnoid"]) for a, s in per.items())


def term_mentions_daily(folder):
    agg = {}
    for r in post_rows(folder):
        if not r["tracked"]:
            continue
        a = agg.setdefault(r["timestamp"].date(), [0, 0, set()])
        a[0] += 1
        a[1] += r["followers"] > 10000
        if r["id_str"] is not None:
            a[2].add(r["id_str"])
    return sorted((d, a[0], a[1], len(a[2])) for d, a in agg.items())


def post_edits(folder):
    agg = {}
    for r in post_rows(folder):
        if r["doc"] is None or r["id_str"] is None:
            continue
        a = agg.setdefault(r["id_str"], [0, set(), r["timestamp"], r["timestamp"]])
        a[0] += 1
        a[1].add(r["value"])
        a[2], a[3] = min(a[2], r["timestamp"]), max(a[3], r["timestamp"])
    return sorted((k, a[0], len(a[1]), a[2], a[3]) for k, a in agg.items() if a[0] >= 2)


def distinct_posts(folder):
    seen, out = set(), []
    for r in sorted(post_rows(folder), key=order_key):
        usable = r["doc"] is not None and r["id_str"] is not None
        if usable and r["id_str"] in seen:
            continue
        if usable:
            seen.add(r["id_str"])
        out.append((r["partition"], r["offset"], r["id_str"] if usable else None, r["value_text"]))
    return sorted(out)


def post_rejects(folder):
    out = []
    for r in post_rows(folder):
        reason = "json" if r["doc"] is None else ("id" if r["id_str"] is None else None)
        if reason:
            out.append((r["partition"], r["offset"], reason, r["value_text"]))
    return sorted(out)


def documents(folder):
    return {r["doc_id"]: r["document"] for r in load(folder, "post_documents")}


def index_upsert(folder):
    index = documents(folder)
    loads = Counter()
    for r in sorted(post_rows(folder), key=order_key):
        if r["tracked"] and r["doc"] is not None and r["id_str"] is not None:
            index[r["id_str"]] = r["value_text"]
            loads[r["id_str"]] += 1
    return index, loads


def index_posts_upsert(folder):
    return sorted(index_upsert(folder)[0].items())


def index_posts_append(folder):
    index = documents(folder)
    for r in post_rows(folder):
        if r["tracked"] and r["doc"] is not None:
            index[f"{r['topic']}-{r['partition']}-{r['offset']}"] = r["value_text"]
    return sorted(index.items())


def index_changes(folder):
    before = documents(folder)
    after, loads = index_upsert(folder)
    out = []
    for d in set(before) | set(after):
        if d not in before:
            c = "new"
        elif loads[d] == 0:
            c = "untouched"
        elif before[d] == after[d]:
            c = "unchanged"
        else:
            c = "replaced"
        out.append((d, c, loads[d]))
    return sorted(out)


# ------------------------------------------------------------------ logs

def all_rows(folder, tables=LOG_TABLES):
    return [r for t in tables for r in load(folder, t)]


def duplicate_positions(folder):
    c = Counter((r["topic"], r["partition"], r["offset"]) for r in all_rows(folder))
    return sorted((*k, n) for k, n in c.items() if n > 1)


def observe_log(folder):
    rows = all_rows(folder)
    stored = Counter((r["topic"], r["partition"]) for r in rows)
    per = {}
    for r in distinct(rows):
        k = (r["topic"], r["partition"])
        s = per.setdefault(k, dict(n=0, lo=r["offset"], hi=r["offset"], t0=r["timestamp"], t1=r["timestamp"],
                                   nk=0, nv=0, b=0))
        s["n"] += 1
        s["lo"], s["hi"] = min(s["lo"], r["offset"]), max(s["hi"], r["offset"])
        s["t0"], s["t1"] = min(s["t0"], r["timestamp"]), max(s["t1"], r["timestamp"])
        s["nk"] += r["key"] is None
        s["nv"] += r["value"] is None
        s["b"] += len(r["value"]) if r["value"] is not None else 0
    return sorted((*k, s["n"], stored[k] - s["n"], s["lo"], s["hi"], s["hi"] - s["lo"] + 1 - s["n"], s["t0"], s["t1"],
                   s["nk"], s["nv"], s["b"]) for k, s in per.items())


def offset_gaps(folder):
    offs = defaultdict(set)
    for r in all_rows(folder):
        offs[(r["topic"], r["partition"])].add(r["offset"])
    out = []
    for k, s in offs.items():
        o = sorted(s)
        for a, b in zip(o, o[1:]):
            if b > a + 1:
                out.append((*k, a + 1, b - 1, b - a - 1))
    return sorted(out)


def late_records(folder):
    per = defaultdict(list)
    for r in distinct(all_rows(folder, ["word_lines", "post_records"])):
        per[(r["topic"], r["partition"])].append(r)
    out = []
    for k, rows in per.items():
        high = None
        for r in sorted(rows, key=lambda r: r["offset"]):
            if high is not None and r["timestamp"] < high:
                out.append((*k, r["offset"], r["timestamp"], high, (high - r["timestamp"]) // dt.timedelta(milliseconds=1)))
            high = r["timestamp"] if high is None else max(high, r["timestamp"])
    return sorted(out)


def hourly_topic_volume(folder):
    agg = {}
    for r in distinct(all_rows(folder)):
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        a = agg.setdefault((r["topic"], h), [0, 0, 0])
        a[0] += 1
        a[1] += r["value"] is None
        a[2] += len(r["value"]) if r["value"] is not None else 0
    return sorted((*k, *v) for k, v in agg.items())


def hot_keys(folder, n=10):
    out = []
    for t in ["txn_records", "profile_changes", "purchase_records"]:
        rows = [r for r in distinct(load(folder, t)) if r["key"] is not None]
        c = Counter(r["key"] for r in rows)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        for i, (k, v) in enumerate(ranked):
            out.append((rows[0]["topic"], i + 1, k, v, v / len(rows)))
    return sorted(out)


def drop_redeliveries(folder):
    seen, out = set(), []
    for r in sorted(distinct(load(folder, "txn_records")), key=lambda r: (r["partition"], r["offset"])):
        k = (r["partition"], r["key"], r["value"])
        if k in seen:
            continue
        seen.add(k)
        out.append((r["topic"], r["partition"], r["offset"]))
    return sorted(out)


def replay_log(folder, partition=2, start=10, count=5):
    rows = sorted((r for r in distinct(load(folder, "txn_records")) if r["partition"] == partition and r["offset"] >= start),
                  key=lambda r: r["offset"])[:count]
    return [(r["partition"], r["offset"], r["timestamp"], r["key"], r["value"]) for r in rows]


def replay_from_time(folder, start):
    rows = distinct(load(folder, "post_records"))
    starts = {}
    for r in rows:
        if r["timestamp"] >= start:
            starts[r["partition"]] = min(starts.get(r["partition"], r["offset"]), r["offset"])
    return sorted((r["partition"], r["offset"], r["timestamp"], text(r["value"])) for r in rows
                  if r["partition"] in starts and r["offset"] >= starts[r["partition"]])


# ------------------------------------------------------------------ consumer groups

def commit_rows(folder):
    seen, out = set(), []
    for r in load(folder, "offset_commits"):
        k = tuple(r.values())
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def resume_positions(folder):
    best = {}
    for r in commit_rows(folder):
        k = (r["group_id"], r["topic"], r["partition"])
        cand = (r["commit_ts"], r["committed_offset"])
        best[k] = max(best.get(k, cand), cand)
    return sorted((*k, v[1], v[0]) for k, v in best.items())


def consumer_lag(folder):
    recs = distinct(all_rows(folder))
    by_part = defaultdict(list)
    for r in recs:
        by_part[(r["topic"], r["partition"])].append(r)
    out = []
    for g, t, p, off, ts in resume_positions(folder):
        rows = by_part.get((t, p), [])
        end = max(r["offset"] for r in rows) + 1 if rows else None
        last = max(r["timestamp"] for r in rows) if rows else None
        out.append((g, t, p, off, end, sum(r["offset"] >= off for r in rows), last, ts))
    return sorted(out)


def commit_rewinds(folder):
    per = defaultdict(list)
    for r in commit_rows(folder):
        per[(r["group_id"], r["topic"], r["partition"])].append(r)
    out = []
    for k, rows in per.items():
        rows.sort(key=lambda r: (r["commit_ts"], r["committed_offset"]))
        for a, b in zip(rows, rows[1:]):
            if b["committed_offset"] < a["committed_offset"]:
                out.append((*k, b["commit_ts"], b["committed_offset"], a["committed_offset"]))
    return sorted(out)


def unconsumed_transactions(folder, group="balance-app", topic="bank-transactions"):
    pos = {p: o for g, t, p, o, _ in resume_positions(folder) if g == group and t == topic}
    return sorted((r["partition"], r["offset"], r["timestamp"], r["key"], r["value"])
                  for r in distinct(load(folder, "txn_records"))
                  if r["partition"] not in pos or r["offset"] >= pos[r["partition"]])

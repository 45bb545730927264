"""Plain sequential replays of uploads, one record at a time, used as test oracles.

They follow the documented rules literally with Python dicts, a formulation
independent of the closed-form aggregates the library uses.
"""

from __future__ import annotations

import datetime as dt
import json
import re

_TS = re.compile(r"^\s*(\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)")


# Academic status after an upload, by stored status (None: no such student) and
# status sent.  Pairs that are not listed take the status sent.
STATUS_AFTER = {
    (None, ""): "REGULAR",
    ("REGULAR", ""): "REGULAR",
    ("REGULAR ", ""): "REGULAR ",
    ("ACTIVE", ""): "ACTIVE",
    ("DETAINED", ""): "DETAINED",
    ("PASSED_OUT", ""): "PASSED_OUT",
    ("STRUCK_OFF", ""): "STRUCK_OFF",
    ("STRUCK_OFF", "REGULAR"): "STRUCK_OFF",
    ("STRUCK_OFF", "REGULAR "): "STRUCK_OFF",
    ("STRUCK_OFF", "DETAINED"): "STRUCK_OFF",
    ("STRUCK_OFF", "PASSED_OUT"): "STRUCK_OFF",
}


def parse_ts(s):
    if s is None:
        return None
    m = _TS.match(str(s))
    if not m:
        return None
    text = m.group(1).replace("T", " ")
    date_part, _, time_part = text.partition(" ")
    y, mo, d = (int(x) for x in date_part.split("-"))
    if not time_part:
        return dt.datetime(y, mo, d)
    hms, _, frac = time_part.partition(".")
    parts = [int(x) for x in hms.split(":")] + [0, 0]
    micro = int((frac + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(y, mo, d, parts[0], parts[1], parts[2], micro)
    except ValueError:
        return None


def blank(s):
    return s is None or str(s).strip() == ""


def loads(p):
    try:
        v = json.loads(p)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def upload_groups(rows):
    """rows: dicts with upload_id, seq; copies removed; grouped by upload in order."""
    seen = {}
    for r in rows:
        seen[(r["upload_id"], r["seq"])] = r
    out = {}
    for (u, s), r in sorted(seen.items()):
        out.setdefault(u, []).append(r)
    return out


def replay_attendance(stored, changes):
    key = ("sbrn", "subject_id", "semester", "section", "class_date")
    table = {tuple(r[k] for k in key): dict(r) for r in stored}
    for u, rows in upload_groups(changes).items():
        if any(r[c] is None for r in rows for c in ("sbrn", "subject_id", "subject", "semester", "section",
                                                    "class_date", "attended")):
            continue
        for r in rows:
            k = tuple(r[c] for c in key)
            cur = table.get(k)
            if cur is None:
                table[k] = {c: r[c] for c in key + ("subject", "attended", "last_updated")}
            elif cur["last_updated"] is not None and r["last_updated"] is not None \
                    and cur["last_updated"] < r["last_updated"]:
                cur["attended"] = r["attended"]
                cur["last_updated"] = r["last_updated"]
    return table


FACULTY = ("faculty_id", "name", "department", "mobile", "email", "designation", "last_updated", "version",
           "is_deleted")


def _strict_int(v):
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return True, v
    if isinstance(v, float):
        return True, int(round(v))
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return True, int(v)
    return False, None


def replay_faculty(stored, uploads):
    table = {r["faculty_id"]: dict(r) for r in stored}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "faculty"]).items():
        recs, ok = [], True
        for r in rows:
            p = loads(r["payload"])
            if p is None or any(f not in p for f in FACULTY) or p["faculty_id"] is None:
                ok = False
                break
            good_v, ver = _strict_int(p["version"])
            good_d, isd = _strict_int(p["is_deleted"])
            lu = p["last_updated"]
            lu_ts = parse_ts(lu)
            if not good_v or not good_d or (not blank(lu) and lu_ts is None):
                ok = False
                break
            rec = {f: as_text(p[f]) for f in FACULTY[:6]}
            rec.update(last_updated=lu_ts, version=ver, is_deleted=isd)
            recs.append(rec)
        if not ok:
            continue
        for rec in recs:
            cur = table.get(rec["faculty_id"])
            if cur is None:
                table[rec["faculty_id"]] = rec
            elif cur["version"] is not None and rec["version"] is not None and cur["version"] <= rec["version"]:
                table[rec["faculty_id"]] = rec
    return table


STUDENT_TEXT = ("sync_id", "name", "department", "semester", "section", "mobile_no", "father_name", "district",
                "photo", "dob", "address", "state", "pincode", "gender", "sr_no", "course", "batch",
                "admission_date", "year_semester")


def student_version(p):
    if "version" not in p:
        return 1
    v = p["version"]
    if v is None or isinstance(v, bool):
        return 1
    if isinstance(v, int):
        return v if v != 0 else 1
    if isinstance(v, float):
        return int(v) if v != 0 else 1
    if isinstance(v, str):
        return int(v) if re.fullmatch(r"\s*[+-]?\d+\s*", v) else 1
    return 1


def student_value_fails(p):
    """A version that an INT column cannot take, or a time that cannot be read."""
    times = [as_text(p.get(c)) for c in ("last_updated", "deleted_at")]
    return not -2**31 <= student_version(p) < 2**31 or any(not blank(t) and parse_ts(t) is None for t in times)


def normalise_student(p, now):
    sbrn = as_text(p.get("sbrn"))
    rec = {c: as_text(p.get(c)) for c in STUDENT_TEXT}
    rec["sbrn"] = sbrn
    sy = as_text(p.get("session_year"))
    if blank(sy):
        if len(sbrn) >= 2:
            sy = str(2000 + int(sbrn[:2])) if re.fullmatch(r"\d\d", sbrn[:2]) else None
    rec["session_year"] = sy
    rec["academic_status"] = as_text(p["academic_status"]) if "academic_status" in p else "REGULAR"
    lu = as_text(p.get("last_updated"))
    rec["last_updated"] = now if blank(lu) else parse_ts(lu)
    rec["version"] = student_version(p)
    isd = p.get("is_deleted", 0)
    rec["is_deleted"] = None if isd is None else (int(isd) if not isinstance(isd, str) or isd.strip().lstrip("+-").isdigit() else None)
    rec["deleted_at"] = parse_ts(as_text(p.get("deleted_at")))
    sp = p.get("status_priority")
    rec["status_priority"] = sp if isinstance(sp, int) and not isinstance(sp, bool) else (
        int(sp) if isinstance(sp, str) and re.fullmatch(r"\s*[+-]?\d+\s*", sp) else None)
    return rec


def replay_students(stored, uploads, now):
    table = {r["sbrn"]: dict(r) for r in stored}
    report = {}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "students"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        written = [p for p in payloads if p.get("sbrn") not in (None, "")]
        if any(student_value_fails(p) for p in written):
            continue
        recs = [normalise_student(p, now) for p in written]
        before = {r["sbrn"]: (table[r["sbrn"]]["version"] if r["sbrn"] in table else None) for r in recs}
        kept = [r for r in recs if r["version"] >= (before[r["sbrn"]] or 0)]
        report[u] = len(kept)
        for r in kept:
            cur = table.get(r["sbrn"])
            if cur is None:
                new = dict(r)
                new.update(status_locked=0, sync_pending=0)
                table[r["sbrn"]] = new
                continue
            if cur["version"] is None:
                continue
            cp = cur.get("status_priority") or 0
            rp = r.get("status_priority") or 0
            if cur["version"] < r["version"] or (cur["version"] == r["version"] and cp < rp):
                new = dict(r)
                new["sync_id"] = cur["sync_id"]
                new["status_locked"] = cur["status_locked"]
                new["sync_pending"] = cur["sync_pending"]
                if cur["status_locked"] == 1:
                    new["academic_status"] = cur["academic_status"]
                table[r["sbrn"]] = new
    return table, report


def attendance_outcomes(stored, changes):
    """Outcome of every change row under the sequential last-write-wins replay."""
    key = ("sbrn", "subject_id", "semester", "section", "class_date")
    table = {tuple(r[k] for k in key): dict(r) for r in stored}
    out = {}
    for u, rows in upload_groups(changes).items():
        if any(r[c] is None for r in rows for c in ("sbrn", "subject_id", "subject", "semester", "section",
                                                    "class_date", "attended")):
            for r in rows:
                out[(u, r["seq"])] = "rejected"
            continue
        for r in rows:
            k = tuple(r[c] for c in key)
            cur = table.get(k)
            if cur is None:
                table[k] = dict(r)
                out[(u, r["seq"])] = "inserted"
            elif cur["last_updated"] is not None and r["last_updated"] is not None \
                    and cur["last_updated"] < r["last_updated"]:
                cur["attended"], cur["last_updated"] = r["attended"], r["last_updated"]
                out[(u, r["seq"])] = "applied"
            else:
                out[(u, r["seq"])] = "stale"
    return out


def student_history(stored, uploads, now):
    """(sbrn, step) -> (upload_id, seq, version, academic_status, last_updated) of the student replay."""
    table = {r["sbrn"]: dict(r) for r in stored}
    hist = {r["sbrn"]: [(None, None, r["version"], r["academic_status"], r["last_updated"])] for r in stored}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "students"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        recs = []
        for r, p in zip(rows, payloads):
            s = p.get("sbrn")
            if s is None or s == "":
                continue
            rec = normalise_student(p, now)
            rec["_seq"] = r["seq"]
            recs.append(rec)
        before = {r["sbrn"]: (table[r["sbrn"]]["version"] if r["sbrn"] in table else None) for r in recs}
        for r in [r for r in recs if r["version"] >= (before[r["sbrn"]] or 0)]:
            cur = table.get(r["sbrn"])
            if cur is None:
                new = dict(r, status_locked=0, sync_pending=0)
            elif cur["version"] is None:
                continue
            elif cur["version"] < r["version"] or (cur["version"] == r["version"]
                                                   and (cur.get("status_priority") or 0) < (r.get("status_priority") or 0)):
                new = dict(r, status_locked=cur["status_locked"], sync_pending=cur["sync_pending"])
                if cur["status_locked"] == 1:
                    new["academic_status"] = cur["academic_status"]
            else:
                continue
            table[r["sbrn"]] = new
            hist.setdefault(r["sbrn"], []).append((u, r["_seq"], new["version"], new["academic_status"],
                                                   new["last_updated"]))
    out = {}
    for k, steps in hist.items():
        first = 0 if steps[0][0] is None else 1
        for i, v in enumerate(steps):
            out[(k, i + first)] = v
    return out


def _int_or_none(v):
    """Integer as a strict column reads it: None when absent/null or not an integer."""
    ok, val = _strict_int(v)
    return val if ok else None


SLOT_KEY = ("department", "semester", "section", "day", "period_no")
SLOT_VALUES = ("period_len", "type", "subject_id", "faculty_id", "room", "last_updated", "version")


def replay_timetable(stored, subjects, uploads, now):
    table = {tuple(r[k] for k in SLOT_KEY): dict(r) for r in stored}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "timetable"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        recs = []
        for p in payloads:
            rec = {k: as_text(p.get(k)) for k in ("department", "semester", "section", "day", "type", "subject_id",
                                                  "faculty_id", "room")}
            rec["period_no"] = _int_or_none(p.get("period_no"))
            rec["period_len"] = _int_or_none(p.get("period_len"))
            lu = as_text(p.get("last_updated"))
            rec["last_updated"] = now if blank(lu) else parse_ts(lu)
            rec["version"] = _int_or_none(p["version"]) if "version" in p else 1
            recs.append(rec)
        if any(r[k] is None for r in recs for k in SLOT_KEY):
            continue
        for rec in recs:
            k = tuple(rec[c] for c in SLOT_KEY)
            cur = table.get(k)
            if cur is None:
                table[k] = dict(rec, id=None, sync_pending=0)
            elif cur["version"] is not None and rec["version"] is not None and cur["version"] <= rec["version"]:
                for c in SLOT_VALUES:
                    cur[c] = rec[c]
    have = {(s["subject_id"], s["semester"], s["department"]) for s in subjects}
    derived = {}
    for r in table.values():
        k = (r["subject_id"], r["semester"], r["department"])
        if r["subject_id"] is None or k in have:
            continue
        t = r["type"]
        if k not in derived or (t is not None and (derived[k] is None or t < derived[k])):
            derived[k] = t if k not in derived or derived[k] is None else min(derived[k], t) if t is not None else derived[k]
    return table, derived


def _decimal(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", v.strip()):
        return float(v.strip())
    return None


def replay_subject_results(stored, uploads):
    key = ("sbrn", "semester", "subject_id", "attempt")
    table = {tuple(r[k] for k in key): dict(r) for r in stored}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "result_subjects"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        recs = []
        for p in payloads:
            rec = {k: as_text(p.get(k)) for k in ("sbrn", "semester", "subject_id", "grade", "status")}
            rec["attempt"] = _int_or_none(p.get("attempt"))
            rec["marks_obtained"] = _decimal(p.get("marks_obtained"))
            rec["max_marks"] = _decimal(p.get("max_marks"))
            rec["last_updated"] = parse_ts(as_text(p.get("last_updated")))
            ok, rid = _strict_int(p.get("id"))
            rec["id"] = rid if ok else None
            recs.append(rec)
        if any(r[k] is None for r in recs for k in key):
            continue
        for rec in recs:
            k = tuple(rec[c] for c in key)
            cur = table.get(k)
            if cur is None:
                table[k] = dict(rec, version=None)
            else:
                for c in ("marks_obtained", "max_marks", "grade", "status", "last_updated"):
                    cur[c] = rec[c]
    return table


def _ymd(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def day_off(d, dep, sem, terms, holidays):
    if d.weekday() == 6 or (d.weekday() == 5 and 8 <= d.day <= 14) or d in holidays:
        return True
    if dep is None or sem is None:
        return False
    rows = sorted((t for t in terms if t["department"] is not None and t["semester"] is not None
                   and t["department"].lower() == dep.lower() and t["semester"].lower() == sem.lower()),
                  key=lambda t: (t["department"], t["semester"]))
    if not rows:
        return False
    t = rows[0]
    return (t["start_date"] is not None and d < t["start_date"]) or (t["end_date"] is not None and d > t["end_date"])


def replay_mark_attendance(sheets, slots, terms, holidays, stored):
    def f(x):
        return None if x is None else x.strip().lower()

    hol = {h["date"] for h in holidays if h["date"] is not None}
    four = {(f(s["department"]), f(s["semester"]), f(s["subject_id"]), f(s["day"])) for s in slots}
    five = {(f(s["department"]), f(s["semester"]), f(s["subject_id"]), f(s["day"]), f(s["section"])) for s in slots}
    key = ("sbrn", "subject_id", "semester", "section", "class_date")
    table = {tuple(r[k] for k in key): dict(r) for r in stored}
    status = {}
    for sh in sorted(sheets, key=lambda r: r["sheet_id"]):
        d = _ymd(sh["date"])
        if d is None:
            status[sh["sheet_id"]] = ("error", 0)
            continue
        if day_off(d, sh["department"], sh["semester"], terms, hol):
            status[sh["sheet_id"]] = ("holiday", 0)
            continue
        k4 = (f(sh["department"]), f(sh["semester"]), f(sh["subject"]), d.strftime("%a").lower())
        hit = k4 in four if sh["section"].lower() == "all" else k4 + (f(sh["section"]),) in five
        if not hit:
            status[sh["sheet_id"]] = ("no_period", 0)
            continue
        status[sh["sheet_id"]] = ("saved", len(sh["attendance"]))
        for e in sh["attendance"]:
            k = (e["sbrn"], sh["subject"], sh["semester"], sh["section"], d)
            cur = table.get(k)
            att = 1 if e["present"] else 0
            if cur is None:
                table[k] = {"sbrn": e["sbrn"], "subject_id": sh["subject"], "subject": sh["subject"],
                            "semester": sh["semester"], "section": sh["section"], "class_date": d, "attended": att,
                            "last_updated": sh["received_at"]}
            elif cur["last_updated"] is not None and cur["last_updated"] < sh["received_at"]:
                cur["attended"], cur["last_updated"] = att, sh["received_at"]
    return status, table


STUDENT_INT = ("version", "sync_pending", "is_deleted", "status_locked", "status_priority")
STUDENT_TS = ("last_updated", "deleted_at")


def _fits(col, v):
    """(fits, value) of a generic-route value for a students column."""
    if v is None:
        return True, None
    if col in STUDENT_INT:
        ok, val = _strict_int(v)
        return ok, val
    if col in STUDENT_TS:
        t = as_text(v)
        ts = parse_ts(t)
        return (ts is not None or blank(t)), ts
    return True, as_text(v)


def replay_universal_students(stored, uploads, now, columns):
    defaults = {"version": 1, "sync_pending": 0, "is_deleted": 0, "status_locked": 0, "last_updated": now,
                "academic_status": "REGULAR"}
    table = {r["sbrn"]: dict(r) for r in stored}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "universal"
                                  and r["table_name"] == "students"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        batch_cols = {c for p in payloads for c in p if c in columns} | {"academic_status"}
        recs, ok = [], True
        for p in payloads:
            rec = {}
            for c in batch_cols:
                good, val = _fits(c, p.get(c))
                ok = ok and good
                rec[c] = val
            if rec.get("sbrn") is None:
                ok = False
            recs.append(rec)
        if not ok:
            continue
        before = {k: dict(v) for k, v in table.items()}
        for rec in recs:
            s = rec["sbrn"]
            if s != "":
                ex = before.get(s)
                es = ((ex["academic_status"] or "") if ex else "").upper()
                inc = (rec.get("academic_status") or "").upper()
                rec["academic_status"] = STATUS_AFTER.get((es if ex else None, inc), inc)
            cur = table.get(s)
            if cur is None:
                new = {c: defaults.get(c) for c in columns}
                new.update(rec)
                table[s] = new
            else:
                cur.update(rec)
    return table


def _raw_number(v):
    """(ok, value) of a value kept as sent: a JSON number, or numeric text with white space."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    val = _decimal(v)
    return (val is not None), val


def replay_semester_results(stored, uploads):
    key = ("sbrn", "semester", "attempt")
    table = {tuple(r[k] for k in key): dict(r) for r in stored}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "results_semester"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        recs = []
        for p in payloads:
            rec = {k: as_text(p.get(k)) for k in ("sbrn", "semester", "result_status")}
            rec["attempt"] = _int_or_none(p.get("attempt"))
            for c in ("total_marks", "percentage", "sgpa"):
                rec[c] = _decimal(p.get(c))
            rec["last_updated"] = parse_ts(as_text(p.get("last_updated")))
            rec["created_at"] = parse_ts(as_text(p.get("created_at")))
            ok, rid = _strict_int(p.get("id"))
            rec["id"] = rid if ok else None
            recs.append(rec)
        if any(r[k] is None for r in recs for k in key):
            continue
        for rec in recs:
            k = tuple(rec[c] for c in key)
            cur = table.get(k)
            if cur is None:
                table[k] = dict(rec, version=None)
            else:
                for c in ("total_marks", "percentage", "result_status", "sgpa", "last_updated"):
                    cur[c] = rec[c]
    return table


def replay_multi(stored_sem, stored_sub, uploads):
    sem_key, sub_key = ("sbrn", "semester", "attempt"), ("sbrn", "semester", "subject_id", "attempt")
    sem = {tuple(r[k] for k in sem_key): dict(r) for r in stored_sem}
    sub = {tuple(r[k] for k in sub_key): dict(r) for r in stored_sub}
    status = {}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "multi"]).items():
        ok, sem_recs, sub_recs = True, [], []
        for r in rows:
            p = loads(r["payload"])
            if p is None:
                ok = False
                break
            if r["table_name"] not in ("results_semester", "result_subjects"):
                continue
            is_sem = r["table_name"] == "results_semester"
            nums = ("total_marks", "percentage", "sgpa") if is_sem else ("marks_obtained", "max_marks")
            texts = ("result_status",) if is_sem else ("grade", "status")
            rec = {k: as_text(p.get(k)) for k in ("sbrn", "semester", "subject_id") + texts}
            rec["attempt"] = _int_or_none(p.get("attempt"))
            for c in nums:
                good, rec[c] = _raw_number(p.get(c))
                ok = ok and good
            good, ver = _strict_int(p["version"]) if "version" in p else (True, 1)
            ok = ok and good
            rec["version"] = ver
            rec["last_updated"] = parse_ts(as_text(p.get("last_updated")))
            rec["created_at"] = parse_ts(as_text(p.get("created_at")))
            okid, rid = _strict_int(p.get("id"))
            rec["id"] = rid if okid else None
            key = sem_key if is_sem else sub_key
            if any(rec[k] is None for k in key):
                ok = False
            (sem_recs if is_sem else sub_recs).append(rec)
        if not ok:
            status[u] = ("rejected", 0, 0)
            continue
        for recs, table, key, cols in ((sem_recs, sem, sem_key, ("total_marks", "percentage", "result_status", "sgpa",
                                                                "last_updated", "version")),
                                       (sub_recs, sub, sub_key, ("marks_obtained", "max_marks", "grade", "status",
                                                                "last_updated", "version"))):
            for rec in recs:
                k = tuple(rec[c] for c in key)
                if k not in table:
                    table[k] = dict(rec)
                else:
                    for c in cols:
                        table[k][c] = rec[c]
        status[u] = ("applied", len(sem_recs), len(sub_recs))
    return status, sem, sub


def replay_schema(known, uploads):
    """Rows (upload_id, table, column, type, action) in the order a record-by-record replay applies them."""
    types = {"TEXT": "string", "INTEGER": "int", "REAL": "double", "BLOB": "binary"}

    def kind(v):
        return types.get(v.upper(), "string") if isinstance(v, str) else "string"

    known = {t: set(c) for t, c in known.items()}
    out = []
    for u, rows in upload_groups([r for r in uploads if r["route"] == "schema"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        for r, p in zip(rows, payloads):
            t = r["table_name"]
            cols = [(k, v) for k, v in p.items() if k.strip() != ""]
            if t not in known:
                if not cols:
                    continue
                known[t] = set()
                for k, v in cols:
                    known[t].add(k)
                    out.append((u, t, k, kind(v), "created"))
            else:
                for k, v in cols:
                    if k not in known[t]:
                        known[t].add(k)
                        out.append((u, t, k, kind(v), "added"))
    return out


def _fits_type(dtype, v):
    """(fits, value) of a generic-route value for a column of Spark type name ``dtype``."""
    if v is None:
        return True, None
    if dtype in ("integer", "long"):
        return _strict_int(v)
    if dtype == "double":
        return _raw_number(v)
    if dtype == "timestamp_ntz":
        t = as_text(v)
        ts = parse_ts(t)
        return (ts is not None or blank(t)), ts
    if dtype == "date":
        d = _ymd(as_text(v).strip())
        return d is not None, d
    return True, as_text(v)


def replay_universal(spec, stored, uploads, now):
    """Generic-route batches onto one table (no status rule); new generated ids are left as None."""
    cols = [n for n, _ in spec.columns]
    types = {n: t.typeName() for n, t in spec.columns}
    defaults = {c: (now if d == "now" else d) for c, d in spec.defaults.items()}
    key = spec.key
    table = {tuple(r[k] for k in key): dict(r) for r in stored}
    fresh = []
    for u, rows in upload_groups([r for r in uploads if r["route"] == "universal"
                                  and r["table_name"] == spec.name]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        batch_cols = {c for p in payloads for c in p if c in cols}
        if not batch_cols:
            continue
        recs, ok = [], True
        for p in payloads:
            rec = {}
            for c in batch_cols:
                good, val = _fits_type(types[c], p.get(c))
                ok = ok and good
                rec[c] = val
            if any(rec.get(k) is None for k in key if k != spec.generated):
                ok = False
            recs.append(rec)
        if not ok:
            continue
        for rec in recs:
            if spec.generated in key and rec.get(spec.generated) is None:
                new = {c: defaults.get(c) for c in cols}
                new.update(rec)
                fresh.append(new)
                continue
            k = tuple(rec.get(c) for c in key)
            cur = table.get(k)
            if cur is None:
                new = {c: defaults.get(c) for c in cols}
                new.update(rec)
                table[k] = new
            else:
                cur.update(rec)
    return table, fresh


def universal_accepted(specs, uploads):
    """(upload_id, table_name) of generic-route uploads a replay applies."""
    out = set()
    groups = {}
    for u, rows in upload_groups([r for r in uploads if r["route"] == "universal"]).items():
        for r in rows:
            groups.setdefault((u, r["table_name"]), []).append(r)
    for (u, t), rows in sorted(groups.items()):
        spec = specs.get(t)
        if spec is None or t == "users":
            continue
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        cols = [n for n, _ in spec.columns]
        types = {n: dt_.typeName() for n, dt_ in spec.columns}
        batch_cols = {c for p in payloads for c in p if c in cols}
        if not batch_cols:
            continue
        ok = True
        for p in payloads:
            for c in batch_cols:
                ok = ok and _fits_type(types[c], p.get(c))[0]
            if any(p.get(k) is None for k in spec.key if k != spec.generated):
                ok = False
        if ok:
            out.add((u, t))
    return out


def timetable_accepted(uploads):
    out = set()
    for u, rows in upload_groups([r for r in uploads if r["route"] == "timetable"]).items():
        payloads = [loads(r["payload"]) for r in rows]
        if any(p is None for p in payloads):
            continue
        if all(as_text(p.get(k)) is not None for p in payloads for k in ("department", "semester", "section", "day")) \
                and all(_int_or_none(p.get("period_no")) is not None for p in payloads):
            out.add(u)
    return out

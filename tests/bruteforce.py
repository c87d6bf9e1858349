"""Plain-Python versions of the post rules, written independently of the Spark code, used
as brute-force expectations on small inputs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

A_TERMS = ("harriet", "calloway")
B_TERMS = ("dexter", "trumbull")


def object_keys(value):
    """Distinct top-level keys of a line holding exactly one JSON object, else None."""
    if value is None:
        return None
    try:
        pairs = json.loads(value, object_pairs_hook=lambda kv: ("__obj__", kv))
    except (ValueError, RecursionError):
        return None
    if not (isinstance(pairs, tuple) and pairs and pairs[0] == "__obj__"):
        return None
    return {k for k, _ in pairs[1]}


def parse(value):
    return json.loads(value)


def _typed(v, kind):
    if kind == "str":
        return v if isinstance(v, str) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    return None


def flatten(msg: dict) -> dict:
    user = msg.get("user") if isinstance(msg.get("user"), dict) else {}
    place = msg.get("place") if isinstance(msg.get("place"), dict) else {}
    rc = _typed(msg.get("retweet_count"), "int")
    if rc is not None and not (-2**31 <= rc < 2**31):
        rc = None
    return {
        "created_at": _typed(msg.get("created_at"), "str"),
        "id": _typed(msg.get("id"), "int"),
        "text": _typed(msg.get("text"), "str"),
        "place": _typed(place.get("full_name"), "str"),
        "retweet_count": rc,
        "user_geo_enabled": _typed(user.get("geo_enabled"), "bool"),
        "user_id": _typed(user.get("id"), "int"),
        "user_location": _typed(user.get("location"), "str"),
        "user_name": _typed(user.get("name"), "str"),
        "user_screen_name": _typed(user.get("screen_name"), "str"),
    }


def clean(text):
    return None if text is None else text.replace("\r", " ").replace("\n", " ")


def label(text) -> str:
    if text is None:
        return "none"
    t = text.lower()
    a = "(" + "|".join(A_TERMS) + ")"
    b = "(" + "|".join(B_TERMS) + ")"
    if re.search(a + ".+" + b, t, re.S) or re.search(b + ".+" + a, t, re.S):
        return "both"
    if re.search(b, t):
        return "trumbull"
    if re.search(a, t):
        return "calloway"
    return "none"


def post_time(created_at):
    if created_at is None or not re.fullmatch(r"\S{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}", created_at):
        return None
    try:
        dt = datetime.strptime(created_at[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def sentences(text):
    if text is None:
        return []
    out = []
    for m in re.finditer(r"[^.!?]+[.!?]*", text):
        s = m.group(0).strip()
        if s:
            out.append(s)
    return out


def sentence_score(sentence, lexicon):
    tokens = re.findall(r"[a-z']+", sentence.lower())
    ps, ss, hits = [], [], 0
    for i, tok in enumerate(tokens):
        entry = lexicon.get(tok)
        if not entry or entry["kind"] != "word":
            continue
        hits += 1
        p, s = entry["polarity"], entry["subjectivity"]
        prev1 = lexicon.get(tokens[i - 1]) if i >= 1 else None
        prev2 = lexicon.get(tokens[i - 2]) if i >= 2 else None
        f, g = 1.0, 1.0
        if prev1 and prev1["kind"] == "intensifier":
            f = prev1["factor"]
            if prev2 and prev2["kind"] == "negator":
                g = prev2["factor"]
        elif prev1 and prev1["kind"] == "negator":
            g = prev1["factor"]
        if p is not None:
            ps.append(min(max(p * f * g, -1.0), 1.0))
        if s is not None:
            ss.append(min(max(s * f, 0.0), 1.0))
    pol = sum(ps) / len(ps) if ps else 0.0
    sub = sum(ss) / len(ss) if ss else 0.0
    return pol, sub, hits


def text_score(text, lexicon):
    scored = [sentence_score(s, lexicon) for s in sentences(text)]
    if not scored:
        return 0.0, 0.0
    return max(p for p, _, _ in scored), max(s for _, s, _ in scored)


def find_state(text, aliases):
    """aliases: list of (alias, state, kind)."""
    if text is None:
        return None
    best = None
    for alias, state, kind in aliases:
        i = text.find(alias)
        if i >= 0:
            cand = (i, 0 if kind == "name" else 1, alias, state)
            if best is None or cand < best:
                best = cand
    return None if best is None else best[3]


def find_city(text, names):
    if text is None or not names:
        return None
    best = None
    for n in names:
        i = text.find(n)
        if i >= 0 and (best is None or (i, n) < best):
            best = (i, n)
    return None if best is None else best[1]


def resolve(place, user_location, aliases, cities, prefer="place"):
    place_city = place_state = None
    if prefer == "place" and place is not None and "," in place:
        parts = place.split(",")
        place_state = find_state(parts[1], aliases)
        place_city = find_city(parts[0], cities.get(place_state, []))
    if place_city is not None:
        return place_city, place_state, "place"
    st = find_state(user_location, aliases)
    city = find_city(user_location, cities.get(st, [])) if st else None
    return city, st, ("profile" if st else None)


def gazetteer_index(gazetteer_rows):
    aliases = set()
    cities: dict[str, set] = {}
    market: dict[tuple, tuple] = {}
    for r in gazetteer_rows:
        if r["state_name"] is not None and r["state_abbrev"] is not None:
            aliases.add((r["state_name"], r["state_abbrev"], "name"))
            aliases.add((r["state_abbrev"], r["state_abbrev"], "code"))
        if r["state_abbrev"] is not None and r["name"] is not None:
            cities.setdefault(r["state_abbrev"], set()).add(r["name"])
        k = (r["name"], r["state_abbrev"])
        if k not in market or r["key"] < market[k][0]:
            market[k] = (r["key"], r["dma_name"])
    return sorted(aliases), {k: sorted(v) for k, v in cities.items()}, {k: v[1] for k, v in market.items()}


def enrich(lines, gazetteer_rows, lexicon_rows):
    """The enriched post rows for (file_name, value) lines, as dicts."""
    lexicon = {r["token"]: r for r in lexicon_rows}
    aliases, cities, market = gazetteer_index(gazetteer_rows)
    flat = []
    for file_name, value in lines:
        if ".tweets" not in file_name:
            continue
        keys = object_keys(value)
        if keys is None or len(keys) <= 2:
            continue
        row = flatten(parse(value))
        row["raw_text"] = row["text"]
        row["text"] = clean(row["text"])
        row["candidate"] = label(row["text"])
        flat.append(row)
    min_text: dict[int, str] = {}
    for r in flat:
        if r["id"] is not None and r["raw_text"] is not None:
            cur = min_text.get(r["id"])
            if cur is None or r["raw_text"] < cur:
                min_text[r["id"]] = r["raw_text"]
    out = []
    for r in flat:
        if r["candidate"] == "none":
            continue
        scored_text = clean(min_text.get(r["id"])) if r["id"] is not None else r["text"]
        pol, sub = text_score(scored_text, lexicon)
        city, state, _ = resolve(r["place"], r["user_location"], aliases, cities)
        dma = market.get((city, state)) if city is not None else None
        ts = post_time(r["created_at"])
        m = ts.hour * 60 + ts.minute if ts else None
        out.append({
            "id": r["id"], "place": r["place"], "retweet_count": r["retweet_count"], "text": r["text"],
            "user_geo_enabled": r["user_geo_enabled"], "user_id": r["user_id"],
            "user_location": r["user_location"], "user_name": r["user_name"],
            "user_screen_name": r["user_screen_name"], "candidate": r["candidate"],
            "subjectivity": sub, "polarity": pol, "date_time": ts, "city": city, "state": state,
            "dma_name": dma,
            "five_minute_interval": None if m is None else m // 5,
            "ten_minute_interval": None if m is None else m // 10,
            "fifteen_minute_interval": None if m is None else m // 15,
            "date": ts.date() if ts else None,
        })
    return out


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b

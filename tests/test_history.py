"""follower_history against a brute-force pass in plain Python over the same rows."""

import json
import os

import pandas as pd

from creatorlake.plans import reports
from creatorlake.sources import html


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _compact(text):
    import re

    if text is None:
        return 0
    t = text.lower().replace(",", "").strip()
    m = re.search(r"([0-9.]+)([kmb]?)", t)
    if not m:
        return 0
    try:
        n = float(m.group(1))
    except ValueError:
        return None
    return int(n * {"": 1, "k": 1e3, "m": 1e6, "b": 1e9}[m.group(2)])


def brute_force(folder):
    df = pd.read_parquet(os.path.join(folder, "captures.parquet"))
    df = df[(df.http_status == 200) & df.body.notna()].drop_duplicates("capture_id")
    out = set()
    for r in df.itertuples():
        followers, keep = None, False
        if r.kind == "instagram_profile":
            try:
                doc = json.loads(r.body)
            except ValueError:
                continue
            if not isinstance(doc, dict) or isinstance(doc.get("error"), dict):
                continue
            bd = doc.get("business_discovery")
            if isinstance(bd, dict):
                keep, followers = True, _int(bd.get("followers_count"))
        elif r.kind == "youtube_channel":
            try:
                items = json.loads(r.body).get("items") or []
            except (ValueError, AttributeError):
                continue
            if items and isinstance(items[0], dict) and items[0].get("id") is not None:
                st = items[0].get("statistics")
                keep = True
                if isinstance(st, dict):
                    raw = st.get("subscriberCount")
                    followers = 0 if raw is None else (int(raw) if str(raw).strip().lstrip("+-").isdigit() else None)
        elif r.kind == "x_user":
            try:
                data = json.loads(r.body).get("data") or []
            except (ValueError, AttributeError):
                continue
            if data and isinstance(data[0], dict):
                keep = True
                pm = data[0].get("public_metrics")
                followers = _int(pm.get("followers_count")) if isinstance(pm, dict) else None
        elif r.kind == "tiktok_profile":
            keep, followers = True, _compact(html.tiktok_profile(r.body)["followers_text"])
        if keep:
            platform = r.kind.split("_")[0]
            out.add((platform, r.key, r.capture_id, followers))
    return out


def test_follower_history_matches_brute_force(spark, sf001):
    got = {
        (r["platform"], r["key"], r["capture_id"], r["followers"])
        for r in reports.follower_history(spark, sf001).collect()
    }
    assert got == brute_force(sf001)


def test_held_out_auc_matches_pairwise_count(spark):
    from creatorlake.operators.scoring import held_out_auc

    rows = [(0.9, 1.0), (0.8, 0.0), (0.7, 1.0), (0.3, 0.0), (0.2, 1.0), (0.1, 0.0)]
    pairs = [(p, n) for p, lp in rows if lp == 1.0 for n, ln in rows if ln == 0.0]
    exact = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    df = spark.createDataFrame(rows, "score double, label double")
    assert abs(held_out_auc(df) - exact) < 1e-9

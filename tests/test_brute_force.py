"""Cleaning chains and identity clusters against plain-Python versions over whole tables."""

import os
import unicodedata

import pandas as pd
import pytest
import regex

from creatorlake.plans import reports

# Python's view of an emoji unit, written independently of the Java pattern.
_EMOJI_CHAR = r"(?:(?![#*0-9\U0001F1E6-\U0001F1FF])\p{Emoji})"
_MODS = "[︎️\U0001F3FB-\U0001F3FF\U000E0020-\U000E007F]*"
_UNIT = regex.compile(
    rf"[#*0-9]️?⃣|[\U0001F1E6-\U0001F1FF]{{2}}|{_EMOJI_CHAR}{_MODS}(?:‍{_EMOJI_CHAR}{_MODS})*"
)


def emoji(s):
    if s is None:
        return None

    def keep(m):
        # Code points unassigned in Unicode 15.1 are not emoji for this rule.
        return m.group(0) if any(unicodedata.category(c) == "Cn" for c in m.group(0)) else ""

    return _UNIT.sub(keep, s)


def mentions(s, repl):
    return None if s is None else regex.sub(r"@[\p{L}\p{N}_]+", repl, s)


def urls(s):
    return None if s is None else regex.sub(r"(?:http|www)\S+", "", s)


def blank(s, chars):
    return None if s is None else "".join(" " if c in chars else c for c in s)


def norm(s):
    return " ".join((s or "").split())[:65535]


def strip(s):
    return None if s is None else s.strip()


CHAINS = {
    "clean_instagram_text": ("insta_user_data", "user_id", {
        "name": lambda r: emoji(r["name"] if r["name"] is not None else ""),
        "bio": lambda r: blank(emoji(mentions(None if r["bio"] is None else r["bio"].replace("/", ""), " ")), "|#&"),
    }),
    "clean_instagram_caption": ("insta_post_data", "post_id", {
        "caption": lambda r: emoji(urls(mentions(r["post_caption"], ""))),
    }),
    "strip_emoji": ("insta_post_data", "post_id", {"caption": lambda r: emoji(r["post_caption"])}),
    "clean_youtube_text": ("youtube_post_data", "video_id", {
        "title": lambda r: blank(emoji(norm(r["video_title"])), "#|@/&"),
        "description": lambda r: blank(emoji(norm(r["video_description"])), "#|@/&"),
    }),
    "clean_youtube_channel_text": ("youtube_user_data", "channel_id", {
        "title": lambda r: norm(r["channel_title"]),
        "description": lambda r: blank(emoji(norm(r["channel_description"])), "#|@/"),
    }),
    "clean_x_text": ("influencer_x", "id", {
        "username": lambda r: emoji(r["username"]),
        "bio": lambda r: blank(blank(emoji(r["bio"]), '@#"/'), "|"),
        "text": lambda r: blank(blank(emoji(r["text"]), '@#"/'), "|"),
    }),
    "clean_tiktok_bio": ("tiktok_user_data", "username", {"bio": lambda r: emoji(strip(r["bio"]))}),
}


def _records(path):
    df = pd.read_parquet(path)
    return [{k: (None if pd.isna(v) else v) for k, v in row.items()} for row in df.to_dict("records")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHAINS))
def test_cleaning_chain(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    table, key, rules = CHAINS[name]
    expected = sorted(
        (tuple([r[key]] + [fn(r) for fn in rules.values()]) for r in _records(os.path.join(tables_dir, f"{table}.parquet"))),
        key=repr,
    )
    got = getattr(reports, name)(spark, tables_dir).select(key, *rules).collect()
    assert sorted(map(tuple, got), key=repr) == expected


def clusters(rows):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    holder = {}
    for r in rows:
        find(("row", r["id"]))
        for col in ("instagram_username", "youtube_username", "tiktok_username", "x_username"):
            v = r[col]
            if v is None:
                continue
            h = v.strip().lower()
            if col == "x_username":
                h = h.lstrip("@")
            if h:
                other = holder.setdefault((col, h), r["id"])
                parent[find(("row", r["id"]))] = find(("row", other))
    groups = {}
    for r in rows:
        groups.setdefault(find(("row", r["id"])), []).append(r["id"])
    return {i: (min(ids), len(ids)) for ids in groups.values() for i in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    expected = clusters(_records(os.path.join(tables_dir, "username_search.parquet")))
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in reports.identity_clusters(spark, tables_dir).collect()}
    assert got == expected

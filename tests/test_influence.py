"""Mention ranking against the exact solution; all accounts are made up."""

import numpy as np
import pytest

from creatorlake.operators.influence import accounts_and_links, mention_ranking

USERS, POSTS = "user_id string, username string, bio string", "user_id string, post_caption string"


def exact(accounts, links):
    """The long-run share of visits, from the equations."""
    place = {handle: i for i, handle in enumerate(sorted(accounts))}
    n = len(place)
    moves = np.full((n, n), 1 / n)
    for source in {s for s, _ in links}:
        targets = [place[t] for s, t in links if s == source]
        moves[place[source]] = 0.15 / n
        moves[place[source], targets] += 0.85 / len(targets)
    share = np.linalg.solve(np.vstack([(np.eye(n) - moves.T)[:-1], np.ones(n)]), np.eye(n)[-1])
    return {handle: share[i] for handle, i in place.items()}


def check(rows, accounts, links):
    got = {row["handle"]: row for row in rows}
    assert len(got) == len(rows) and sum(row["rank"] for row in rows) == pytest.approx(1)
    want = exact(accounts, links)
    assert {h: r["rank"] for h, r in got.items()} == {h: pytest.approx(share, rel=5e-4) for h, share in want.items()}
    assert {h: r["mentioned_by"] for h, r in got.items()} == {h: sum(t == h for _, t in links) for h in want}


def test_ranks_equal_the_exact_solution(spark):
    users = spark.createDataFrame(
        [("1", " Ada ", "with @bob and @BOB."), ("2", "bob", "@ada"), ("3", "ADA", "@cid @ada"), ("4", "cid", None), ("5", "eve", "@fox @ada"), ("6", " ", "@lost")],
        USERS,
    )
    posts = spark.createDataFrame([("4", "@gus"), ("4", "@gus again"), ("9", "@nobody"), ("2", None)], POSTS)
    links = {("ada", "bob"), ("bob", "ada"), ("ada", "cid"), ("eve", "fox"), ("eve", "ada"), ("cid", "gus")}
    check(mention_ranking(users, posts).collect(), {"ada", "bob", "cid", "eve", "fox", "gus"}, links)


def test_without_links(spark):
    users = spark.createDataFrame([("1", "ada", None), ("2", "bob", "@bob")], USERS)
    posts = spark.createDataFrame([], POSTS)
    assert sorted(map(tuple, mention_ranking(users, posts).collect())) == [("ada", 0.5, 0), ("bob", 0.5, 0)]
    assert mention_ranking(users.limit(0), posts).collect() == []


def test_stored_tables(spark, sf01):
    users, posts = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("insta_user_data", "insta_post_data"))
    accounts, links = accounts_and_links(users, posts)
    accounts, links = {row[0] for row in accounts.collect()}, {tuple(row) for row in links.collect()}
    assert links
    check(mention_ranking(users, posts).collect(), accounts, links)

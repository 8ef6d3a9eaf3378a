from collections import defaultdict

from creatorlake.llm import sharding

from .conftest import prose


def check(rows, shards, largest):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row["shard"]].append(row)
    total = sum(row["size"] for row in rows)
    for shard, own in by_shard.items():
        assert 0 <= shard < shards
        assert sorted(row["slot"] for row in own) == list(range(len(own)))
        assert abs(sum(row["size"] for row in own) - total / shards) <= largest + total / shards * 2 * sharding.COPIES_SLACK


def test_near_equal_bytes_though_a_third_are_copies(spark):
    texts = [prose(i, 5 + i % 90) for i in range(400)] + [prose(0, 40)] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs, 7).collect()
    assert {row["doc_id"] for row in rows} == set(range(600))
    assert all(row["size"] == len(texts[row["doc_id"]]) + 8 for row in rows)
    check(rows, 7, max(map(len, texts)) + 8)


def test_odd_rows_and_no_rows(odd_docs, no_docs, tmp_path):
    rows = sharding.assign_shards(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    assert {row["size"] for row in rows if row["doc_id"] in (0, 1)} == {8}
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_shards_are_written_whole(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(50)], "doc_id long, text string")
    sharding.write_shards(docs, sharding.assign_shards(docs, 4), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, written.select("doc_id", "text").collect())) == sorted(map(tuple, docs.collect()))

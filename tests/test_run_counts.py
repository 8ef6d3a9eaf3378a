"""run_counts agrees with the batches the loads build and with discovery."""

from pyspark.sql import functions as F

from creatorlake.plans import discovery, loads
from creatorlake.sources.store import TableStore


def test_run_counts_match_load_batches(spark, sf001, tmp_path):
    counts = {r["metric"]: r["value"] for r in loads.run_counts(spark, sf001).collect()}
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=sf001)
    ig = loads.load_instagram_tables(spark, sf001, store=store)
    tt = loads.load_tiktok_tables(spark, sf001, store=store)
    yt = loads.load_youtube_tables(spark, sf001, store=store)
    xx = loads.load_x_tables(spark, sf001, store=store)

    def distinct(df, key):
        return df.select(key).filter(F.col(key).isNotNull()).distinct().count()

    assert counts["instagram_users"] == distinct(ig.user_batch, "user_id")
    assert counts["instagram_posts"] == distinct(ig.post_batch, "post_id")
    assert counts["tiktok_users"] == distinct(tt.user_batch, "username")
    assert counts["tiktok_videos"] == distinct(tt.post_batch, "video_id")
    assert counts["youtube_channels"] == distinct(yt.user_batch, "channel_id")
    assert counts["youtube_videos"] == distinct(yt.post_batch, "video_id")
    assert counts["x_users"] == distinct(xx.user_batch, "id")
    found = discovery.link_identities(spark, sf001)
    assert counts["discovered_handles"] == found.count()
    assert counts["tiktok_matched"] == found.filter(F.col("tiktok_username").isNotNull()).count()

-- Each X profile repeated on each of its tweets.
WITH p AS (
    WITH c AS (
        SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
        WHERE kind = 'x_user' AND http_status = 200 AND body IS NOT NULL
    ),
    l AS (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c
    ),
    u AS (
        SELECT key, json_extract(body, '$.data[0]') AS u FROM l WHERE rn = 1 AND json_valid(body)
    )
    SELECT key,
           json_extract_string(u, '$.id') AS user_id,
           json_extract_string(u, '$.name') AS name,
           json_extract_string(u, '$.username') AS username,
           json_extract_string(u, '$.description') AS description,
           CASE WHEN regexp_matches(json_extract_string(u, '$.created_at'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z$') THEN TRY_CAST(regexp_replace(json_extract_string(u, '$.created_at'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z$', '\1 \2') AS TIMESTAMP) END AS created_at,
           CASE WHEN json_type(u, '$.verified') = 'BOOLEAN' THEN json_extract(u, '$.verified')::BOOLEAN END AS verified,
           json_extract_string(u, '$.location') AS location,
           json_extract_string(u, '$.profile_image_url') AS profile_image_url,
           CASE WHEN json_type(u, '$.public_metrics.followers_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(u, '$.public_metrics.followers_count')::BIGINT END AS followers_count,
           CASE WHEN json_type(u, '$.public_metrics.following_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(u, '$.public_metrics.following_count')::BIGINT END AS following_count,
           CASE WHEN json_type(u, '$.public_metrics.tweet_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(u, '$.public_metrics.tweet_count')::BIGINT END AS tweet_count,
           CASE WHEN json_type(u, '$.public_metrics.listed_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(u, '$.public_metrics.listed_count')::BIGINT END AS listed_count
    FROM u WHERE json_type(u) = 'OBJECT'
),
t AS (
    WITH c AS (
        SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
        WHERE kind = 'x_tweets' AND http_status = 200 AND body IS NOT NULL
    ),
    l AS (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c
    ),
    i AS (
        SELECT key, body, unnest(range(coalesce(json_array_length(body, '$.data'), 0)::BIGINT)) AS pos
        FROM l WHERE rn = 1 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
    ),
    t AS (SELECT key, pos, json_extract(body, '$.data[' || pos || ']') AS t FROM i)
    SELECT key AS user_id, pos::INT AS pos,
           json_extract_string(t, '$.id') AS tweet_id,
           json_extract_string(t, '$.text') AS text,
           CASE WHEN regexp_matches(json_extract_string(t, '$.created_at'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z$') THEN TRY_CAST(regexp_replace(json_extract_string(t, '$.created_at'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z$', '\1 \2') AS TIMESTAMP) END AS created_at,
           CASE WHEN json_type(t, '$.public_metrics.retweet_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(t, '$.public_metrics.retweet_count')::BIGINT END AS retweet_count,
           CASE WHEN json_type(t, '$.public_metrics.reply_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(t, '$.public_metrics.reply_count')::BIGINT END AS reply_count,
           CASE WHEN json_type(t, '$.public_metrics.like_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(t, '$.public_metrics.like_count')::BIGINT END AS like_count,
           CASE WHEN json_type(t, '$.public_metrics.quote_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(t, '$.public_metrics.quote_count')::BIGINT END AS quote_count
    FROM t
)
SELECT p.key, p.user_id, p.username, p.followers_count, t.pos, t.tweet_id, t.text, t.created_at, t.like_count
FROM p JOIN t ON p.user_id = t.user_id

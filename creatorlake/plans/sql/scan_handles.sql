-- Each stored non-null handle per registry row and platform, unchanged.
SELECT id, 'instagram' AS platform, instagram_username AS handle FROM username_search WHERE instagram_username IS NOT NULL
UNION ALL SELECT id, 'youtube', youtube_username FROM username_search WHERE youtube_username IS NOT NULL
UNION ALL SELECT id, 'tiktok', tiktok_username FROM username_search WHERE tiktok_username IS NOT NULL
UNION ALL SELECT id, 'x', x_username FROM username_search WHERE x_username IS NOT NULL

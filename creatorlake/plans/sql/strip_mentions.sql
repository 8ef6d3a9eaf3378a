-- Bios with '@word' mentions replaced by a space and deleted.
SELECT user_id,
       regexp_replace(bio, '@[\pL\pN_]+', ' ', 'g') AS bio_space,
       regexp_replace(bio, '@[\pL\pN_]+', '', 'g') AS bio_empty
FROM insta_user_data

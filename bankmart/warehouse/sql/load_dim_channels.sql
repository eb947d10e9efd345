-- Staged channels with an upper-case category and a typed flag.
SELECT * REPLACE (
  upper(channel_category) AS channel_category,
  coalesce(lower(is_digital) = 'true', false) AS is_digital
) FROM stg_channels

-- The latest delivery of each article, language trimmed and lower-cased.
SELECT article_id, conflict_id, published_at, received_at, outlet,
       nullif(lower(regexp_replace(language, '^\s+|\s+$', '', 'g')), '') AS language,
       headline, word_count
FROM news_articles
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at DESC) = 1

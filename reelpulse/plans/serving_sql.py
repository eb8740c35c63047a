"""SQL statements of the jobs on the serving and status tables, for cross-checking.

Each constant is one DuckDB query over views named after the stored tables.
"""

from reelpulse.plans.flagship_sql import CATALOG_AND_TAGGING_CTES
from reelpulse.plans.messages_sql import DELETE_NOTICES_SQL, POST_TIME_FORM

CONTESTED_MENTIONS_SQL = CATALOG_AND_TAGGING_CTES + """
SELECT t.title, d.title AS loser, count(*) AS posts
FROM tagged t JOIN numbered_posts p USING (rid) JOIN dictionary d ON contains(p.text, d.title) AND d.title <> t.title
GROUP BY ALL"""

RECONCILE_TITLE_DAYS_SQL = CATALOG_AND_TAGGING_CTES + """
SELECT moviename, year, month, day,
       CASE WHEN s.moviename IS NULL THEN 'missing' WHEN e.moviename IS NULL THEN 'orphan'
            WHEN s.release_date IS NOT DISTINCT FROM e.release_date
             AND s.totaltweets IS NOT DISTINCT FROM e.totaltweets AND s.popularity IS NOT DISTINCT FROM e.popularity
             AND s.voteaverage IS NOT DISTINCT FROM e.voteaverage AND s.votecount IS NOT DISTINCT FROM e.votecount
            THEN 'current' ELSE 'stale' END AS state,
       s.totaltweets AS stored_tweets, e.totaltweets AS expected_tweets
FROM title_days s FULL JOIN serving e USING (moviename, year, month, day)"""

CHART_STORED_SERIES_SQL = """
SELECT moviename, list(d ORDER BY d) AS days, list(totaltweets ORDER BY d) AS tweets,
       list(votecount ORDER BY d) AS votes, list(voteaverage ORDER BY d) AS averages
FROM (SELECT *, TRY_CAST(year || '-' || month || '-' || day AS DATE) AS d FROM title_days)
WHERE d IS NOT NULL GROUP BY moviename"""

CURATE_STATUS_ARCHIVE_SQL = f"""
WITH deleted AS (SELECT status_id FROM ({DELETE_NOTICES_SQL}) WHERE status_id IS NOT NULL),
payloads AS (
  SELECT received_at, msg_id, value::JSON AS j FROM stream_messages
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
ranked AS (
  SELECT (j->>'$.id')::BIGINT AS id, j, row_number() OVER (PARTITION BY j->>'$.id' ORDER BY received_at DESC, msg_id DESC) AS rn
  FROM payloads WHERE j->>'$.id' IS NOT NULL
),
latest AS (
  SELECT *, CASE WHEN regexp_full_match(j->>'$.created_at', '{POST_TIME_FORM}')
                 THEN try_strptime(substr(j->>'$.created_at', 5), '%b %d %H:%M:%S +0000 %Y') END AS posted_at
  FROM ranked WHERE rn = 1 AND id NOT IN (SELECT status_id FROM deleted)
)
SELECT id, posted_at, CAST(posted_at AS DATE) AS post_day, j->>'$.text' AS text, j->>'$.lang' AS lang,
       (j->>'$.user.id')::BIGINT AS user_id, (j->>'$.user.followers_count')::BIGINT AS followers_count,
       (j->>'$.favorite_count')::BIGINT AS favorite_count, (j->>'$.retweet_count')::BIGINT AS retweet_count,
       (j->>'$.in_reply_to_status_id')::BIGINT AS in_reply_to_status_id,
       (j->>'$.coordinates.coordinates[0]')::DOUBLE AS lon, (j->>'$.coordinates.coordinates[1]')::DOUBLE AS lat
FROM latest"""

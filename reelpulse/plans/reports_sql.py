"""Independent SQL statements of the mention reports and catalog jobs.

Like ``flagship_sql``, each constant is one DuckDB query over views named
after the stored tables, restating a job by brute force for cross-checking.
"""

from reelpulse.plans.flagship_sql import CATALOG_AND_TAGGING_CTES

# Tagged posts joined back to their post row, and the per-day last reading.
_MORE_CTES = CATALOG_AND_TAGGING_CTES + r""",
tagged_posts AS (
  SELECT t.title, p.*,
         CASE WHEN regexp_full_match(p.created_at,
              '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}')
              THEN CAST(try_strptime(substr(p.created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS DATE)
         END AS day
  FROM tagged t JOIN numbered_posts p USING (rid)
),
readings AS (
  SELECT title, day, release_date, popularity, vote_average, vote_count
  FROM metrics WHERE rn = 1
)
"""

CATALOG_DAILY_METRICS_SQL = _MORE_CTES + """
SELECT r.title, r.day, r.release_date, r.popularity, r.vote_average, r.vote_count, f.in_feeds
FROM readings r JOIN (
  SELECT original_title AS title, snapshot_day AS day, list_sort(list_distinct(list(feed))) AS in_feeds
  FROM named WHERE snapshot_day IS NOT NULL GROUP BY ALL) f USING (title, day)"""

TOP_TITLES_DAILY_SQL = _MORE_CTES + """
SELECT day, rank::INT AS rank, title, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, title) AS rank FROM daily)
WHERE rank <= 5"""

ROLLING_MENTIONS_7D_SQL = _MORE_CTES + """
SELECT a.title, a.day, sum(b.mentions) AS mentions_7d, count(*)::INT AS days_active
FROM daily a JOIN daily b ON a.title = b.title AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.title, a.day"""

MENTION_SHARE_DAILY_SQL = _MORE_CTES + """
SELECT day, title, mentions, mentions / sum(mentions) OVER (PARTITION BY day) AS share FROM daily"""

_VOTE_GAIN = _MORE_CTES + """,
gains AS (
  SELECT r.title, r.day, coalesce(d.mentions, 0) AS mentions, r.vote_count,
         r.vote_count - p.vote_count AS vote_gain, r.popularity
  FROM readings r
  LEFT JOIN daily d ON d.title = r.title AND d.day = r.day
  LEFT JOIN readings p ON p.title = r.title AND p.day = r.day - 1
)
"""

VOTE_GAIN_VS_MENTIONS_SQL = _VOTE_GAIN + "SELECT * FROM gains"

MENTION_VOTE_REGRESSION_SQL = _VOTE_GAIN + """
SELECT title, n,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM (SELECT title, count(*) AS n, covar_samp(mentions, vote_gain) AS cxy,
             var_samp(mentions) AS vx, var_samp(vote_gain) AS vy,
             avg(mentions) AS mx, avg(vote_gain) AS my
      FROM gains WHERE vote_gain IS NOT NULL GROUP BY title)
WHERE n >= 3"""

MENTION_CORRELATION_SQL = _MORE_CTES + """
SELECT moviename, count(*) AS n_days,
       CASE WHEN count(*) >= 2 AND stddev_samp(totaltweets) > 0 AND stddev_samp(votecount) > 0
            THEN covar_samp(totaltweets, votecount)
                 / (stddev_samp(totaltweets) * stddev_samp(votecount)) END AS r
FROM serving WHERE votecount IS NOT NULL GROUP BY moviename"""

RELEASE_WINDOW_MENTIONS_SQL = _MORE_CTES + """,
last_release AS (
  SELECT original_title AS title,
         arg_max({'r': release_date}, (snapshot_ts, feed, pos)).r AS release_date
  FROM named GROUP BY original_title
)
SELECT d.title, (d.day - TRY_CAST(r.release_date AS DATE))::INT AS offset_days,
       sum(d.mentions) AS mentions
FROM daily d JOIN last_release r USING (title)
WHERE regexp_full_match(r.release_date, '\\d{4}-\\d{2}-\\d{2}')
  AND TRY_CAST(r.release_date AS DATE) IS NOT NULL
GROUP BY ALL"""

UNTAGGED_SHARE_DAILY_SQL = _MORE_CTES + """,
readable AS (
  SELECT p.rid,
         CAST(try_strptime(substr(p.created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS DATE) AS day
  FROM numbered_posts p
  WHERE p.text IS NOT NULL AND regexp_full_match(p.created_at,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \\d{2} \\d{2}:\\d{2}:\\d{2} \\+0000 \\d{4}')
)
SELECT day, count(*) AS posts, count(t.rid) AS tagged,
       (count(*) - count(t.rid)) / count(*) AS untagged_share
FROM readable r LEFT JOIN tagged t USING (rid)
WHERE day IS NOT NULL GROUP BY day"""

ENGAGEMENT_BY_TITLE_DAY_SQL = _MORE_CTES + """
SELECT title, day, count(*) AS posts, coalesce(sum(favorite_count), 0) AS favorites,
       coalesce(sum(retweet_count), 0) AS retweets,
       coalesce(sum("user".followers_count), 0) AS reach,
       count(DISTINCT "user".id) AS authors
FROM tagged_posts WHERE day IS NOT NULL GROUP BY title, day"""

TOP_POSTERS_PER_TITLE_SQL = _MORE_CTES + """
SELECT title, rank::INT AS rank, user_id, screen_name, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY posts DESC, user_id) AS rank FROM (
    SELECT title, "user".id AS user_id, count(*) AS posts,
           arg_max({'s': "user".screen_name}, id).s AS screen_name
    FROM tagged_posts WHERE "user".id IS NOT NULL GROUP BY title, "user".id))
WHERE rank <= 3"""

MENTIONS_BY_LANGUAGE_SQL = _MORE_CTES + """
SELECT title, day, lang, count(*) AS mentions
FROM tagged_posts WHERE day IS NOT NULL GROUP BY title, day, lang"""

RETWEET_TABLE_SQL = _MORE_CTES + """
SELECT moviename, userid, 'https://lnk.example/u/' || CAST(userid AS VARCHAR) AS userURL,
       r.u1 AS RTURL1, r.u2 AS RTURL2, r.rt AS RTURL2id
FROM (SELECT title AS moviename, "user".id AS userid,
             arg_max({'u1': urls[1], 'u2': urls[2], 'rt': retweeted_status_id}, id) AS r
      FROM tagged_posts
      WHERE retweeted_status_id IS NOT NULL AND "user".id IS NOT NULL
      GROUP BY title, "user".id)"""

MENTIONS_VS_SUCCESS_LATEST_SQL = _MORE_CTES + """,
latest_day AS (SELECT CAST(max(snapshot_ts) AS DATE) AS day FROM elements),
last_any AS (
  SELECT original_title AS title, arg_max({'r': release_date, 'p': popularity,
         'a': vote_average, 'c': vote_count}, (snapshot_ts, feed, pos)) AS m
  FROM named GROUP BY original_title
)
SELECT d.title AS moviename, l.m.r AS release_date, year(d.day)::INT AS year,
       month(d.day)::INT AS month, day(d.day)::INT AS day, d.mentions AS totaltweets,
       l.m.p AS popularity, l.m.a AS voteaverage, l.m.c AS votecount
FROM daily d JOIN latest_day x ON d.day = x.day JOIN last_any l ON l.title = d.title"""

MENTIONS_VS_SUCCESS_LEGACY_SQL = _MORE_CTES + """,
ordered AS (
  SELECT d.title, d.day, d.mentions, m.release_date, m.popularity, m.vote_average,
         m.vote_count, m.snapshot_ts, m.feed, m.pos
  FROM daily d JOIN metrics m ON m.rn = 1 AND m.title = d.title AND m.day = d.day
),
stripped AS (
  SELECT regexp_replace(title, '[^\\x00-\\x7F]', '', 'g') AS moviename,
         year(day)::INT AS year, month(day)::INT AS month, day(day)::INT AS day,
         release_date, mentions::INT AS totaltweets,
         CAST(trunc(popularity) AS INTEGER) AS popularity,
         CAST(trunc(vote_average) AS INTEGER) AS voteaverage, vote_count::INT AS votecount,
         row_number() OVER (PARTITION BY regexp_replace(title, '[^\\x00-\\x7F]', '', 'g'), day
                            ORDER BY snapshot_ts DESC, feed DESC, pos DESC) AS rn
  FROM ordered
)
SELECT moviename, release_date, year, month, day, totaltweets, popularity, voteaverage,
       votecount FROM stripped WHERE rn = 1"""

UPSERT_TITLE_DAYS_SQL = _MORE_CTES + """
SELECT * FROM serving
UNION ALL
SELECT o.* FROM title_days o
WHERE NOT EXISTS (SELECT 1 FROM serving s WHERE s.moviename = o.moviename AND s.year = o.year
                  AND s.month = o.month AND s.day = o.day)"""

_FEED_SETS = _MORE_CTES + """,
sets AS (
  SELECT DISTINCT feed, snapshot_day AS day, original_title AS title
  FROM named WHERE snapshot_day IS NOT NULL
),
feed_days AS (
  SELECT DISTINCT feed, snapshot_day AS day FROM elements WHERE snapshot_day IS NOT NULL
)
"""

CATALOG_CHURN_SQL = _FEED_SETS + """,
days AS (
  SELECT feed, day, lag(day) OVER (PARTITION BY feed ORDER BY day) AS prev_day FROM feed_days
)
SELECT d.feed, d.day,
       (SELECT count(*) FROM sets s WHERE s.feed = d.feed AND s.day = d.day) AS titles,
       (SELECT count(*) FROM sets s WHERE s.feed = d.feed AND s.day = d.day AND s.title NOT IN
          (SELECT title FROM sets p WHERE p.feed = d.feed AND p.day = d.prev_day)) AS entered,
       (SELECT count(*) FROM sets p WHERE p.feed = d.feed AND p.day = d.prev_day AND p.title NOT IN
          (SELECT title FROM sets s WHERE s.feed = d.feed AND s.day = d.day)) AS left_count
FROM days d WHERE d.prev_day IS NOT NULL"""

FEED_OVERLAP_SQL = _FEED_SETS + """
SELECT day,
       (SELECT count(*) FROM sets s WHERE s.day = d.day AND s.feed = 'now_playing') AS now_playing,
       (SELECT count(*) FROM sets s WHERE s.day = d.day AND s.feed = 'upcoming') AS upcoming,
       (SELECT count(*) FROM sets a JOIN sets b ON a.title = b.title AND a.day = b.day
        WHERE a.day = d.day AND a.feed = 'now_playing' AND b.feed = 'upcoming') AS both
FROM (SELECT day FROM feed_days GROUP BY day
      HAVING count(*) FILTER (WHERE feed = 'now_playing') > 0
         AND count(*) FILTER (WHERE feed = 'upcoming') > 0) d"""

READ_SNAPSHOTS_SQL = _MORE_CTES + """,
all_elements AS (
  SELECT snapshot_id, feed, array_no, pos::INT AS pos, json_extract(piece, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(json_array_length(piece)::BIGINT)) AS pos FROM arrays)
)
SELECT snapshot_id, feed, array_no, pos,
       json_extract_string(e, '$.original_title') AS original_title,
       json_extract_string(e, '$.release_date') AS release_date,
       TRY_CAST(json_extract(e, '$.popularity') AS DOUBLE) AS popularity,
       TRY_CAST(json_extract(e, '$.vote_average') AS DOUBLE) AS vote_average,
       TRY_CAST(json_extract(e, '$.vote_count') AS BIGINT) AS vote_count,
       json_extract_string(e, '$.date') AS date, NULL::VARCHAR AS corrupt
FROM all_elements
UNION ALL
SELECT c.snapshot_id, c.feed, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, c.value
FROM catalog_snapshots c JOIN line_ok USING (snapshot_id) WHERE NOT line_ok.ok"""

CATALOG_QUARANTINE_SQL = _MORE_CTES + """
SELECT snapshot_id, NULL::INT AS array_no, 'unparsable' AS reason FROM line_ok WHERE NOT ok
UNION ALL
SELECT snapshot_id, array_no, 'no_sentinel' FROM arrays
WHERE NOT (json_array_length(piece) > 0 AND json_exists(piece, '$[#-1].date'))"""

STREAM_LATEST_CATALOG_SQL = _MORE_CTES + """
SELECT original_title AS title,
       arg_max({'ts': snapshot_ts, 'feed': feed, 'r': release_date, 'p': popularity,
                'a': vote_average, 'c': vote_count}, (snapshot_ts, feed, pos)) AS m
FROM named GROUP BY original_title"""
STREAM_LATEST_CATALOG_SQL = ("SELECT title, m.ts AS snapshot_ts, m.feed, m.r AS release_date, "
                             "m.p AS popularity, m.a AS vote_average, m.c AS vote_count FROM ("
                             + STREAM_LATEST_CATALOG_SQL + ")")

MENTION_LAG_CORRELATION_SQL = _VOTE_GAIN + """
SELECT a.title, a.lag::INT AS lag, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(a.mentions) > 0 AND stddev_samp(b.vote_gain) > 0
            THEN covar_samp(a.mentions, b.vote_gain)
                 / (stddev_samp(a.mentions) * stddev_samp(b.vote_gain)) END AS r
FROM (SELECT *, unnest(range(1, 8)) AS lag FROM gains) a
JOIN gains b ON b.title = a.title AND b.day = a.day + CAST(a.lag AS INTEGER)
WHERE b.vote_gain IS NOT NULL
GROUP BY a.title, a.lag"""

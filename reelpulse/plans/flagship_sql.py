"""Independent SQL statements of the flagship family, for cross-checking.

Each constant is one self-contained DuckDB query over views named after the
stored tables (``posts``, ``catalog_snapshots``, ...).  They restate what
the Spark jobs compute by brute force - every post against every title -
so that the tests can compare the two on small tables.
"""

# Catalog lines split into arrays, accepted arrays, stamped film elements,
# the ranked dictionary, tagged posts and daily counts.
CATALOG_AND_TAGGING_CTES = r"""
WITH lines AS (
  SELECT snapshot_id, feed, value,
         string_split(regexp_replace(value, '\}\]\s*\[', '}]' || chr(30) || '[', 'g'), chr(30)) AS parts
  FROM catalog_snapshots
),
split_pieces AS (
  SELECT snapshot_id, feed, value, i::INT AS array_no, trim(parts[i + 1]) AS text
  FROM (SELECT *, unnest(range(len(parts)::BIGINT)) AS i FROM lines)
),
pieces AS (
  SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS piece FROM split_pieces
),
line_ok AS (
  SELECT snapshot_id, bool_and(coalesce(json_type(piece) = 'ARRAY', false)) AS ok
  FROM pieces GROUP BY snapshot_id
),
arrays AS (
  SELECT p.* FROM pieces p JOIN line_ok USING (snapshot_id) WHERE line_ok.ok
),
accepted AS (
  SELECT *, json_array_length(piece)::BIGINT AS n, json_extract_string(piece, '$[#-1].date') AS sdate
  FROM arrays
  WHERE json_array_length(piece) > 0 AND json_exists(piece, '$[#-1].date')
),
raw_elements AS (
  SELECT snapshot_id, array_no, feed, pos::INT AS pos, sdate,
         json_extract(piece, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(n - 1)) AS pos FROM accepted)
),
elements AS (
  SELECT snapshot_id, array_no, pos, feed,
         TRY_CAST(sdate AS TIMESTAMP) AS snapshot_ts,
         TRY_CAST(substr(sdate, 1, 10) AS DATE) AS snapshot_day,
         json_extract_string(e, '$.original_title') AS original_title,
         json_extract_string(e, '$.release_date') AS release_date,
         TRY_CAST(json_extract(e, '$.popularity') AS DOUBLE) AS popularity,
         TRY_CAST(json_extract(e, '$.vote_average') AS DOUBLE) AS vote_average,
         TRY_CAST(json_extract(e, '$.vote_count') AS BIGINT) AS vote_count
  FROM raw_elements
),
named AS (
  SELECT * FROM elements WHERE original_title IS NOT NULL AND original_title <> ''
),
firsts AS (
  SELECT original_title AS title, snapshot_ts, feed, pos,
         row_number() OVER (PARTITION BY original_title
                            ORDER BY snapshot_ts NULLS FIRST, feed, pos) AS rn
  FROM named
),
dictionary AS (
  SELECT row_number() OVER (ORDER BY snapshot_ts NULLS FIRST, feed, pos, title) AS priority, title
  FROM firsts WHERE rn = 1
),
numbered_posts AS (
  SELECT row_number() OVER () AS rid, * FROM posts
),
tagged AS (
  SELECT p.rid, any_value(p.id) AS id, any_value(p.created_at) AS created_at,
         arg_min(d.title, d.priority) AS title
  FROM numbered_posts p JOIN dictionary d ON contains(p.text, d.title)
  GROUP BY p.rid
),
dated AS (
  SELECT *, CAST(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS DATE) AS day
  FROM tagged
  WHERE regexp_full_match(created_at,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}')
),
daily AS (
  SELECT day, title, count(*) AS mentions FROM dated WHERE day IS NOT NULL GROUP BY day, title
),
metrics AS (
  SELECT original_title AS title, snapshot_day AS day, release_date, popularity, vote_average,
         vote_count, snapshot_ts, feed, pos,
         row_number() OVER (PARTITION BY original_title, snapshot_day
                            ORDER BY snapshot_ts DESC NULLS LAST, feed DESC, pos DESC) AS rn
  FROM named WHERE snapshot_day IS NOT NULL
),
serving AS (
  SELECT d.title AS moviename, m.release_date, year(d.day)::INT AS year,
         month(d.day)::INT AS month, day(d.day)::INT AS day, d.mentions AS totaltweets,
         m.popularity, m.vote_average AS voteaverage, m.vote_count AS votecount
  FROM daily d JOIN metrics m ON m.rn = 1 AND m.title = d.title AND m.day = d.day
)
"""

MENTIONS_VS_SUCCESS_SQL = CATALOG_AND_TAGGING_CTES + "SELECT * FROM serving"

TITLE_DICTIONARY_SQL = CATALOG_AND_TAGGING_CTES + "SELECT priority, title FROM dictionary"

TAG_MENTIONS_SQL = CATALOG_AND_TAGGING_CTES + "SELECT id, created_at, title FROM tagged"

DAILY_MENTIONS_SQL = CATALOG_AND_TAGGING_CTES + "SELECT day, title, mentions FROM daily"

STAMP_SNAPSHOTS_SQL = CATALOG_AND_TAGGING_CTES + """
SELECT snapshot_id, array_no, pos, feed, snapshot_ts, snapshot_day, original_title,
       release_date, popularity, vote_average, vote_count FROM elements"""

TITLE_SERIES_SQL = CATALOG_AND_TAGGING_CTES + """
SELECT make_date(year, month, day) AS day_date, totaltweets, popularity, voteaverage, votecount
FROM serving
WHERE moviename = 'Ember Falls'
  AND make_date(year, month, day) BETWEEN DATE '2024-03-01' AND DATE '2024-05-30'"""

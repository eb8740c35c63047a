"""Independent SQL statements of the raw-message and status-archive jobs.

Each constant is one DuckDB query over views named after the stored tables.
"""

POST_TIME_FORM = (r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} "
                  r"\+0000 \d{4}")

_KINDS = r"""
WITH kinds AS (
  SELECT *, CASE WHEN contains(value, 'in_reply_to_status') THEN 'status'
                 WHEN contains(value, 'delete') THEN 'delete'
                 WHEN contains(value, 'limit') THEN 'limit'
                 WHEN contains(value, 'warning') THEN 'warning'
                 ELSE 'other' END AS kind,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM stream_messages
),
distinct_messages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic_partition, msg_offset
                                              ORDER BY msg_id) AS rn FROM kinds)
  WHERE rn = 1
)
"""

CLASSIFY_MESSAGES_SQL = _KINDS + "SELECT msg_id, topic_partition, msg_offset, kind FROM kinds"

DELETE_NOTICES_SQL = _KINDS + """
SELECT msg_id,
       CASE WHEN json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.delete.status.id') AS BIGINT) END AS status_id,
       CASE WHEN json_type(j, '$.delete.status.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.delete.status.user_id') AS BIGINT) END AS user_id
FROM kinds WHERE kind = 'delete'"""

LIMIT_NOTICES_SQL = _KINDS + """
SELECT msg_id,
       CASE WHEN json_type(j, '$.limit.track') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.limit.track') AS BIGINT) END AS track
FROM kinds WHERE kind = 'limit'"""

WARNING_NOTICES_SQL = _KINDS + """
SELECT msg_id, coalesce(json_extract_string(j, '$.warnings.message'),
                        json_extract_string(j, '$.warning.message')) AS message
FROM kinds WHERE kind = 'warning'"""

LATE_STATUS_REPORT_SQL = _KINDS + f"""
SELECT (CAST(received_at AS DATE) - created_day)::INT AS days_late, count(*) AS statuses
FROM (SELECT received_at,
             CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '{POST_TIME_FORM}')
                  THEN CAST(try_strptime(substr(json_extract_string(j, '$.created_at'), 5),
                                         '%b %d %H:%M:%S +0000 %Y') AS DATE) END AS created_day
      FROM distinct_messages WHERE kind = 'status' AND j IS NOT NULL)
WHERE created_day IS NOT NULL GROUP BY ALL"""

PUBLISH_MESSAGES_SQL = _KINDS + "SELECT msg_id, value FROM kinds WHERE kind <> 'warning'"

ARCHIVE_STATUSES_SQL = _KINDS + """
SELECT topic_partition, msg_offset, value FROM distinct_messages WHERE kind = 'status'"""

BACKFILL_ARCHIVE_SQL = """
SELECT value FROM stream_messages
WHERE NOT contains(value, chr(10)) AND NOT contains(value, chr(13))"""

INGEST_POST_STREAM_SQL = _KINDS + """
SELECT topic_partition, msg_offset, msg_id, value FROM distinct_messages"""

STREAM_MESSAGE_KINDS_SQL = _KINDS + """
SELECT CAST(received_at AS DATE) AS day, kind, count(*) AS messages
FROM distinct_messages GROUP BY ALL"""

DRAIN_CATALOG_SNAPSHOTS_SQL = "SELECT snapshot_id, feed, value FROM catalog_snapshots"

DEDUPE_POSTS_SQL = """
SELECT id, count(*) AS copies, max(favorite_count) AS favorite_count,
       max(retweet_count) AS retweet_count
FROM posts WHERE id IS NOT NULL GROUP BY id"""

APPLY_DELETIONS_SQL = """
SELECT id, created_at, text, "user".id AS user_id FROM posts
WHERE id IS NOT NULL
  AND id NOT IN (SELECT "delete".status.id FROM posts WHERE "delete".status.id IS NOT NULL)"""

FILTER_POSTS_SQL = """
SELECT id, lang, lon, lat, text FROM posts
WHERE lang = 'en' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"""

POST_TIME_QUARANTINE_SQL = f"""
SELECT id, created_at,
       CASE WHEN created_at IS NULL OR created_at = '' THEN 'missing' ELSE 'format' END AS reason
FROM posts
WHERE id IS NOT NULL AND (created_at IS NULL OR created_at = ''
      OR NOT regexp_full_match(created_at, '{POST_TIME_FORM}')
      OR try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') IS NULL)"""

REPLY_THREAD_ROOTS_SQL = """
WITH RECURSIVE ordered AS (
  SELECT row_number() OVER () AS pos, id, in_reply_to_status_id FROM posts WHERE id IS NOT NULL
),
statuses AS (
  SELECT id, arg_min(in_reply_to_status_id, pos)
             FILTER (WHERE in_reply_to_status_id IS NOT NULL) AS parent
  FROM ordered GROUP BY id
),
links AS (
  SELECT s.id, s.parent, p.id IS NOT NULL AS parent_present,
         CASE WHEN p.id IS NOT NULL THEN s.parent END AS next
  FROM statuses s LEFT JOIN statuses p ON p.id = s.parent
),
walk(start, cur, steps) AS (
  SELECT id, id, 0 FROM links WHERE parent IS NOT NULL
  UNION ALL
  SELECT w.start, l.next, w.steps + 1
  FROM walk w JOIN links l ON l.id = w.cur
  WHERE l.next IS NOT NULL AND w.steps < (SELECT count(*) FROM statuses)
),
ends AS (
  SELECT start, arg_max(cur, steps) AS root_id, max(steps) AS steps FROM walk GROUP BY start
)
SELECT e.start AS id, e.root_id, greatest(e.steps, 1)::INT AS depth, l.parent_present
FROM ends e JOIN links l ON l.id = e.start
JOIN links r ON r.id = e.root_id
WHERE r.next IS NULL"""

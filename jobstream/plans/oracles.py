"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each constant reads the tables as views named after them and returns the
same rows as the job of the same name; the tests compare the two.
"""

# Distinct messages: copies of (topic, partition, offset) count once.
_MESSAGES = "(SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_messages)"

REWRITTEN_FEEDS = """
SELECT source, file, count(*) AS crawls, count(DISTINCT content) AS versions,
       min(crawled_at) AS first_crawl, max(crawled_at) AS last_crawl
FROM feed_files GROUP BY source, file HAVING count(DISTINCT content) >= 2
"""

OFFSET_RESETS = """
SELECT commit_id, group_id, topic, "partition", committed_at, previous_offset, committed_offset,
       previous_offset - committed_offset AS reread
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                           ORDER BY committed_at, commit_id) AS previous_offset
      FROM offset_commits) t
WHERE committed_offset < previous_offset
"""

_POSITIONS = f"""
WITH parts AS (SELECT "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
               FROM {_MESSAGES} m GROUP BY "partition"),
     groups AS (SELECT DISTINCT group_id FROM offset_commits WHERE topic = 'job-postings'),
     latest AS (SELECT group_id, "partition", committed_offset, committed_at FROM (
                  SELECT *, row_number() OVER (PARTITION BY group_id, "partition"
                                               ORDER BY committed_at DESC, commit_id DESC) AS rn
                  FROM offset_commits WHERE topic = 'job-postings') x WHERE rn = 1),
     pos AS (SELECT g.group_id, p."partition", coalesce(l.committed_offset, p.first_offset) AS start_offset,
                    l.committed_offset IS NOT NULL AS from_commit, l.committed_at AS last_commit, p.end_offset
             FROM groups g CROSS JOIN parts p
             LEFT JOIN latest l ON l.group_id = g.group_id AND l."partition" = p."partition")
"""

RESUME_POSITIONS = _POSITIONS + """
SELECT group_id, "partition", start_offset, from_commit FROM pos
"""

CONSUMER_LAG = _POSITIONS + f"""
SELECT pos.group_id, pos."partition", start_offset, end_offset,
       (SELECT count(*) FROM {_MESSAGES} m WHERE m."partition" = pos."partition"
                                           AND m."offset" >= pos.start_offset) AS lag,
       last_commit
FROM pos
"""

LATE_MESSAGES = f"""
SELECT "partition", "offset", "timestamp", ahead,
       epoch_us(ahead) - epoch_us("timestamp") AS late_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM {_MESSAGES} m) t
WHERE "timestamp" < ahead
"""

REPLAY_TIME_RANGE = f"""
WITH b AS (SELECT "partition",
                  min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS s,
                  min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-04-01 00:00:00+00') AS e
           FROM {_MESSAGES} m GROUP BY "partition")
SELECT m."partition", m."offset", m.key, m.value, m."timestamp"
FROM {_MESSAGES} m JOIN b ON m."partition" = b."partition"
WHERE b.s IS NOT NULL AND m."offset" >= b.s AND (b.e IS NULL OR m."offset" < b.e)
"""

DUPLICATE_PUBLICATIONS = f"""
SELECT value, count(*) AS copies, count(DISTINCT key) AS keys,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM {_MESSAGES} m WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

INDEX_ID_MISMATCHES = """
WITH e AS (SELECT doc_id, sha256(json_object('company_name', company_name, 'post_link', post_link,
                                             'job', job, 'location', location)::VARCHAR) AS expected_id
           FROM index_docs)
SELECT e.doc_id, e.expected_id, EXISTS (SELECT 1 FROM index_docs i WHERE i.doc_id = e.expected_id) AS taken
FROM e WHERE e.doc_id <> e.expected_id
"""

COMPACT_INDEX_LOG = """
SELECT doc_id, company_name, post_link, job, salary, location, deadline, "timestamp", "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC,
                                   batch_id DESC) AS n FROM index_log) t
WHERE n = 1
"""

STORE_REJECTS_REPORT = """
SELECT DISTINCT ON (job, batch_id, topic, "partition", "offset")
       job, batch_id, topic, "partition", "offset", "timestamp", reason, "key", "value"
FROM stream_rejects
"""

FEED_ELEMENTS_TO_TOPIC_LAG = f"""
WITH sent AS (SELECT file_id, pos, min(m."timestamp") AS sent
              FROM message_origins o JOIN {_MESSAGES} m USING (topic, "partition", "offset") GROUP BY file_id, pos)
SELECT f.file_id, source, file, crawled_at, count(sent) AS published,
       min(epoch_us(sent) - epoch_us(crawled_at)) AS first_lag_us,
       max(epoch_us(sent) - epoch_us(crawled_at)) AS last_lag_us,
       avg(epoch_us(sent) - epoch_us(crawled_at)) AS mean_lag_us
FROM feed_files f LEFT JOIN sent s ON f.file_id = s.file_id GROUP BY ALL
"""

EXPIRE_POSTINGS = r"""
SELECT doc_id, closes, coalesce(closes < DATE '2026-03-01', false) AS expired
FROM (SELECT doc_id, CASE WHEN regexp_full_match(t, '\d\d-\d\d-\d{4}') THEN try_strptime(t, '%d-%m-%Y')
                          WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN try_strptime(t, '%d/%m/%Y')
                          WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d') END::DATE AS closes
      FROM (SELECT doc_id, regexp_replace(deadline, '^\s+|\s+$', '', 'g') AS t FROM index_docs) a) b
"""

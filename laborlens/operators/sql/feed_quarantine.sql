-- Invalid fetches of the feed, each with the first rule it breaks.
WITH f AS (SELECT fetch_id, arg_min(source, received_at) AS source, min(received_at) AS received_at,
             arg_min(payload, received_at) AS payload FROM scraped_postings GROUP BY fetch_id),
p AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj FROM f),
q AS (SELECT *,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.posting_key') END AS posting_key,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.title') END AS title,
        CASE WHEN is_obj THEN json_extract(payload, '$.salary') END AS sal,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.scraped_at') END AS ts FROM p),
r AS (SELECT *,
        CASE WHEN json_type(sal) = 'OBJECT' AND json_type(sal, '$.min_k') IN ('UBIGINT', 'BIGINT')
                  AND json_type(sal, '$.max_k') IN ('UBIGINT', 'BIGINT')
             THEN json_extract(sal, '$.min_k')::BIGINT END AS min_k,
        CASE WHEN json_type(sal) = 'OBJECT' AND json_type(sal, '$.min_k') IN ('UBIGINT', 'BIGINT')
                  AND json_type(sal, '$.max_k') IN ('UBIGINT', 'BIGINT')
             THEN json_extract(sal, '$.max_k')::BIGINT END AS max_k,
        CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)$')
             THEN try_cast(ts AS TIMESTAMPTZ) END AS event_time FROM q),
v AS (SELECT *, CASE WHEN NOT is_obj THEN 'unparseable'
                     WHEN coalesce(trim(posting_key), '') = '' THEN 'missing_key'
                     WHEN coalesce(trim(title), '') = '' THEN 'missing_title'
                     WHEN min_k IS NULL OR max_k IS NULL OR min_k > max_k THEN 'bad_salary'
                     WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason FROM r)
SELECT fetch_id, source, reason, received_at AS first_received_at FROM v WHERE reason IS NOT NULL

-- uses: split_lines
WITH trimmed AS (
    SELECT *, list_transform(fields, lambda field: trim(field, ' ')) AS bare,
           regexp_extract(
               trim(fields[1], ' '),
               '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?: UTC|Z|([+-]\d\d:[0-5]\d))?$',
               ['clock', 'shift']
           ) AS moment
    FROM split_lines
), typed AS (
    SELECT file_name, line_no, fields,
           try_cast(moment.clock || coalesce(nullif(moment.shift, ''), '+00:00') AS TIMESTAMPTZ) AS event_time,
           fields[2] AS event_type,
           CASE WHEN regexp_full_match(bare[3], '[+-]?\d+') THEN try_cast(bare[3] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(bare[4], '[+-]?\d+') THEN try_cast(bare[4] AS BIGINT) END AS category_id,
           fields[5] AS category_code,
           fields[6] AS brand,
           CASE WHEN regexp_full_match(bare[7], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(bare[7] AS DOUBLE)) THEN try_cast(bare[7] AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(bare[8], '[+-]?\d+') THEN try_cast(bare[8] AS BIGINT) END AS user_id,
           fields[9] AS user_session
    FROM trimmed
)
SELECT * EXCLUDE (fields),
       CASE WHEN len(fields) <> 9 THEN 'field_count'
            WHEN fields[1] IS NOT NULL AND event_time IS NULL THEN 'event_time'
            WHEN fields[3] IS NOT NULL AND product_id IS NULL THEN 'product_id'
            WHEN fields[4] IS NOT NULL AND category_id IS NULL THEN 'category_id'
            WHEN fields[7] IS NOT NULL AND price IS NULL THEN 'price'
            WHEN fields[8] IS NOT NULL AND user_id IS NULL THEN 'user_id'
            ELSE 'accepted' END AS outcome
FROM typed

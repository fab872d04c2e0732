-- Rows of the JSON array between each reply's first '[' and last ']' when
-- that span is a JSON array of objects; missing fields default to '', 0, 0.0.
WITH s AS (
    SELECT reply_id, survey, regexp_extract(reply, '(?s)\[.*\]') AS span FROM theme_replies
), a AS (
    SELECT reply_id, survey, CAST(json_extract(span, '$[*]') AS JSON[]) AS els
    FROM s WHERE span <> '' AND json_valid(span) AND json_type(span) = 'ARRAY'
), e AS (
    SELECT reply_id, survey, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS position
    FROM a WHERE list_bool_and(list_transform(els, lambda x: json_type(x) = 'OBJECT')) OR len(els) = 0
)
SELECT reply_id, survey, CAST(position AS INTEGER) AS position,
       coalesce(json_extract_string(el, '$.categoria'), '') AS categoria,
       coalesce(CAST(json_extract(el, '$.cantidad') AS BIGINT), 0) AS cantidad,
       coalesce(CAST(json_extract(el, '$.porcentaje') AS DOUBLE), 0.0) AS porcentaje
FROM e

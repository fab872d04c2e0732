-- Per survey, the rows of its latest reply of the month that parses to at
-- least one theme (ties on time go to the larger reply id).
WITH p AS (
WITH s AS (
    SELECT reply_id, survey, regexp_extract(reply, '(?s)\[.*\]') AS span FROM theme_replies
    WHERE CAST(requested_at AS DATE) BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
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
), r AS (
    SELECT DISTINCT p.survey, p.reply_id, t.requested_at FROM p JOIN theme_replies t USING (reply_id)
), l AS (
    SELECT survey, arg_max(reply_id, (requested_at, reply_id)) AS reply_id FROM r GROUP BY survey
)
SELECT p.survey, p.reply_id, p.position, p.categoria, p.cantidad AS respuestas,
       p.porcentaje AS pct_total
FROM p JOIN l USING (survey, reply_id)

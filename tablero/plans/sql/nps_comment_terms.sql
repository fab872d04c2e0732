-- Per month, folded terms of the comments with the score of those who use them.
WITH c AS (
    SELECT row_number() OVER () AS id, strftime(response_date, '%Y-%m') AS mes, comment,
           coalesce(score >= 9, false) AS p, coalesce(score < 7, true) AS d
    FROM nps_responses WHERE comment IS NOT NULL
), m AS (
    SELECT mes, count(*) AS n, count_if(p) - count_if(d) AS x FROM c GROUP BY 1
), w AS (
    SELECT id, mes, p, d, unnest(regexp_extract_all(
        lower(regexp_replace(strip_accents(comment), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS termino
    FROM c
), t AS (
    SELECT mes, termino, count(*) AS n, count_if(p) AS p, count_if(d) AS d
    FROM (SELECT DISTINCT * FROM w WHERE length(termino) >= 3) GROUP BY 1, 2
)
SELECT t.mes, termino, t.n AS respuestas, p AS promotores, d AS detractores,
       sign(p - d) * ((abs(p - d) * 2000 + t.n) // (2 * t.n)) / 10.0 AS nps,
       sign(x) * ((abs(x) * 2000 + m.n) // (2 * m.n)) / 10.0 AS nps_mes
FROM t JOIN m ON t.mes = m.mes

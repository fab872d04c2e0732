-- Per survey and month of the six-month window ending with the report month:
-- shares of easy, neutral and difficult answers among the classified ones,
-- rounded half to even on the exact ratio; an absent class is NULL.
WITH v AS (
    SELECT survey, q1, try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS ts
    FROM survey_responses
    WHERE lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), c AS (
    SELECT survey, strftime(ts, '%Y-%m') AS mes, month(ts) AS m,
           lower(regexp_replace(strip_accents(coalesce(q1, '')), '[^\x00-\x7F]', '', 'g')) AS t
    FROM v
    WHERE CAST(ts AS DATE) BETWEEN CAST(CAST('{month}-01' AS DATE) - INTERVAL 5 MONTH AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
), k AS (
    SELECT survey, mes, m,
           CASE WHEN contains(t, 'nem') THEN 'N'
                WHEN contains(t, 'dificil') OR contains(t, 'dificl') THEN 'D'
                WHEN contains(t, 'facil') OR contains(t, 'facl') THEN 'F' END AS k
    FROM c
), g AS (
    SELECT survey, mes, any_value(m) AS m, count(*) FILTER (WHERE k = 'F') AS f,
           count(*) FILTER (WHERE k = 'N') AS nn, count(*) FILTER (WHERE k = 'D') AS d,
           count(*) AS n
    FROM k WHERE k IS NOT NULL GROUP BY survey, mes
)
SELECT survey, mes,
       ['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'][m] AS mes_label,
       CASE WHEN f > 0 THEN round_even(f * 1000.0 / n, 0) / 10 END AS facil_pct,
       CASE WHEN nn > 0 THEN round_even(nn * 1000.0 / n, 0) / 10 END AS neutro_pct,
       CASE WHEN d > 0 THEN round_even(d * 1000.0 / n, 0) / 10 END AS dificil_pct,
       n AS respuestas
FROM g

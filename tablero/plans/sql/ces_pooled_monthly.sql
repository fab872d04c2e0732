-- Per month, all surveys pooled: counts and shares of easy, neutral and
-- difficult answers among the classified ones, half to even; zero is NULL.
WITH k AS (
    SELECT strftime(try_strptime(start_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS mes,
           CASE WHEN contains(t, 'nem') THEN 'N'
                WHEN contains(t, 'dificil') OR contains(t, 'dificl') THEN 'D'
                WHEN contains(t, 'facil') OR contains(t, 'facl') THEN 'F' END AS k
    FROM (SELECT *, lower(regexp_replace(strip_accents(coalesce(q1, '')), '[^\x00-\x7F]', '', 'g')) AS t
          FROM survey_responses
          WHERE lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
), g AS (
    SELECT mes, count(*) FILTER (WHERE k = 'F') AS f, count(*) FILTER (WHERE k = 'N') AS nn,
           count(*) FILTER (WHERE k = 'D') AS d, count(*) AS n
    FROM k WHERE k IS NOT NULL GROUP BY mes
)
SELECT mes, f AS facil, nn AS neutro, d AS dificil, n AS respuestas,
       CASE WHEN f > 0 THEN round_even(f * 1000.0 / n, 0) / 10 END AS facil_pct,
       CASE WHEN nn > 0 THEN round_even(nn * 1000.0 / n, 0) / 10 END AS neutro_pct,
       CASE WHEN d > 0 THEN round_even(d * 1000.0 / n, 0) / 10 END AS dificil_pct
FROM g

-- Per survey and month of the parsed start: rows failing each validity test.
WITH c AS (
    SELECT survey,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END AS ts,
           NOT coalesce(lower(finished) IN ('verdadero', 'true', '1'), false) AS nf,
           coalesce(lower(status) IN ('vista previa de encuesta', 'survey preview'), false) AS pv
    FROM survey_responses
)
SELECT survey, strftime(ts, '%Y-%m') AS mes, count(*) AS filas,
       count(*) FILTER (WHERE nf) AS no_finalizadas,
       count(*) FILTER (WHERE pv) AS previas,
       count(*) FILTER (WHERE ts IS NULL) AS fecha_invalida,
       count(*) FILTER (WHERE NOT nf AND NOT pv AND ts IS NOT NULL) AS validas
FROM c GROUP BY ALL

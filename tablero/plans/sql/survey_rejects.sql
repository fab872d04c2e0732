-- Rows failing validation with the first failing test and its cell.
WITH c AS (
    SELECT survey, response_id, finished, status, start_date,
           NOT coalesce(lower(finished) IN ('verdadero', 'true', '1'), false) AS nf,
           coalesce(lower(status) IN ('vista previa de encuesta', 'survey preview'), false) AS pv,
           NOT coalesce(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad
    FROM survey_responses
)
SELECT survey, response_id,
       CASE WHEN nf THEN 'no_finalizada' WHEN pv THEN 'previa' ELSE 'fecha_invalida' END AS motivo,
       CASE WHEN nf THEN finished WHEN pv THEN status ELSE start_date END AS valor
FROM c WHERE nf OR pv OR bad

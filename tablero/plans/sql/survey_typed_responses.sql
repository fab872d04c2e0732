-- Every response with its parsed start, numeric duration, finished and
-- preview flags and effort class.
SELECT survey, response_id,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END AS start_ts,
       CASE WHEN regexp_full_match(trim(duration_seconds, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(duration_seconds, ' ') AS DOUBLE) END AS duracion_s,
       coalesce(lower(finished) IN ('verdadero', 'true', '1'), false) AS finalizada,
       coalesce(lower(status) IN ('vista previa de encuesta', 'survey preview'), false) AS previa,
       CASE WHEN contains(t, 'nem') THEN 'Neutro'
            WHEN contains(t, 'dificil') OR contains(t, 'dificl') THEN 'Dificil'
            WHEN contains(t, 'facil') OR contains(t, 'facl') THEN 'Facil'
            ELSE 'Sin clasificar' END AS ces_class
FROM (SELECT *, lower(regexp_replace(strip_accents(coalesce(q1, '')), '[^\x00-\x7F]', '', 'g')) AS t
      FROM survey_responses)

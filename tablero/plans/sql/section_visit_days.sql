-- Distinct user-days of visits to the two target sections in the month.
SELECT DISTINCT usr.user_id AS user_id, ds,
       CASE WHEN path = '/fees_section/success' THEN 'costos' ELSE 'pricing' END AS section
FROM page_tracks
WHERE ds BETWEEN CAST('{month}-01' AS DATE)
      AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
  AND usr.user_id IS NOT NULL
  AND (path = '/fees_section/success'
       OR (path = '/rate_plans/tiered/flow'
           AND CASE WHEN json_valid(event_data)
                    THEN json_extract_string(event_data, '$.step') END = '101'))

-- Exact distinct signed-in visitors per day and target section.
SELECT ds, section, count(*) AS usuarios FROM (
    SELECT DISTINCT usr.user_id AS user_id, ds,
           CASE WHEN path = '/fees_section/success' THEN 'costos' ELSE 'pricing' END AS section
    FROM page_tracks
    WHERE usr.user_id IS NOT NULL
      AND (path = '/fees_section/success'
           OR (path = '/rate_plans/tiered/flow'
               AND CASE WHEN json_valid(event_data)
                        THEN json_extract_string(event_data, '$.step') END = '101')))
GROUP BY ds, section

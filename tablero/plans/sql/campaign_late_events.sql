-- Per month of the event day: rows ingested after the month closed, their
-- users, and the largest ingestion delay in days.
SELECT strftime(ds_dt, '%Y-%m') AS mes, count(*) AS filas,
       count(*) FILTER (WHERE ingested_at >= date_trunc('month', ds_dt) + INTERVAL 1 MONTH) AS filas_tardias,
       count(DISTINCT user_id) FILTER (WHERE ingested_at >= date_trunc('month', ds_dt) + INTERVAL 1 MONTH) AS usuarios_tardios,
       CAST(max(date_diff('day', ds_dt, CAST(ingested_at AS DATE))) AS INTEGER) AS max_retraso_dias,
       count(*) FILTER (WHERE ingested_at >= date_trunc('month', ds_dt) + INTERVAL 1 MONTH) * 100::DOUBLE / count(*) AS pct_tardias
FROM campaign_events GROUP BY 1

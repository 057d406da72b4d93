-- uses: typed_web_events
WITH first_run AS (
    SELECT * FROM typed_web_events WHERE ingested_at < '2026-04-01'
), second_run AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM typed_web_events
    WHERE ingested_at < '2026-07-01' AND horodatage > (SELECT coalesce(max(horodatage), '1900-01-01') FROM first_run)
), third_run AS (
    SELECT * FROM second_run
    UNION ALL
    SELECT * FROM typed_web_events WHERE horodatage > (SELECT coalesce(max(horodatage), '1900-01-01') FROM second_run)
)
SELECT * EXCLUDE (ingested_at) FROM third_run

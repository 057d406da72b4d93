-- uses: typed_web_events
SELECT * EXCLUDE (ingested_at) FROM typed_web_events

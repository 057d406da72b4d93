-- uses: fact_orders
WITH runs AS (
    SELECT *, (ingested_at >= '2026-04-01')::INT + (ingested_at >= '2026-07-01')::INT AS run FROM fact_orders
)
SELECT * EXCLUDE (run) FROM runs o
WHERE NOT EXISTS (SELECT 1 FROM runs later WHERE later.cmdnum = o.cmdnum AND later.run > o.run)

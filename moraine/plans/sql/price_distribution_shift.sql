WITH priced AS (
    SELECT _ingested_at::DATE AS ingest_date, is_burst,
        len([border FOR border IN [10, 20, 50, 100, 200, 500] IF healed_price >= border]) AS own_band
    FROM {{ healed_items }} JOIN bronze_items USING (order_item_id)
    WHERE healed_price IS NOT NULL
), bands AS (
    SELECT ingest_date, band, count(*) AS item_count, avg(is_burst::INT) AS burst_share,
        count(*) FILTER (own_band = band) AS in_band
    FROM (SELECT *, unnest(range(7)) AS band FROM priced)
    GROUP BY ALL
)
SELECT ingest_date, item_count, burst_share, sum(abs(in_band / item_count - usual)) / 2 AS distance
FROM (SELECT *, sum(in_band) OVER (PARTITION BY band) / sum(item_count) OVER (PARTITION BY band) AS usual FROM bands)
GROUP BY ALL

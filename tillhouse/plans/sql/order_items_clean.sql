-- uses: require_keys
WITH typed AS (SELECT * REPLACE (
    CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(price AS FLOAT))
        THEN TRY_CAST(price AS FLOAT) END AS price,
    CASE WHEN regexp_full_match(freight_value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(freight_value AS FLOAT))
        THEN TRY_CAST(freight_value AS FLOAT) END AS freight_value)
    FROM require_keys
)
SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value),
    (typed.price + typed.freight_value)::DOUBLE AS item_total
FROM typed

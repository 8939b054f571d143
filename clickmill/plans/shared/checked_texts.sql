-- Every row of `texts` with the reason why `text` is invalid (null if it is valid) and its fields.
WITH documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts
),
typed AS (
    SELECT *,
        try_cast(doc ->> 'timeStamp' AS BIGINT) AS time_stamp,
        try_cast(doc ->> 'productId' AS BIGINT) AS product_id,
        try_cast(doc ->> 'userId' AS BIGINT) AS user_id,
        doc ->> 'referrer' AS referrer,
        try_cast(doc ->> 'retailPrice' AS INT) AS retail_price,
        try_cast(doc ->> 'productDiscountPct' AS INT) AS product_discount_pct,
        try_cast(doc ->> 'cartDiscountPct' AS INT) AS cart_discount_pct,
        try_cast(doc ->> 'actionCode' AS INT) AS action_code,
        try_cast(doc ->> 'marginPct' AS INT) AS margin_pct,
        try_cast(json_extract(doc, '$.inputProps') AS MAP(VARCHAR, VARCHAR)) AS input_props,
        json_type(doc, [
            '$.timeStamp', '$.productId', '$.userId', '$.retailPrice', '$.productDiscountPct',
            '$.cartDiscountPct', '$.actionCode', '$.marginPct'
        ]) AS number_types
    FROM documents
)
SELECT * EXCLUDE (doc, number_types),
    list_count([
        time_stamp, product_id, user_id, retail_price, product_discount_pct, cart_discount_pct,
        action_code, margin_pct
    ]) AS numbers_read,
    CASE
        WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], number_types)
            OR len(list_filter(number_types, lambda kind: kind <> 'NULL')) > numbers_read
            OR json_type(doc, '$.referrer') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.inputProps') NOT IN ('OBJECT', 'NULL')
            OR NOT list_has_all(['VARCHAR'], json_type(doc, '$.inputProps.*'))
            THEN 'wrong_type'
        WHEN numbers_read < 8 OR referrer IS NULL THEN 'missing_field'
    END AS reason
FROM typed

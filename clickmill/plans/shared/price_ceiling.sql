CASE
    WHEN product_id % 5 <> 0 THEN 100
    WHEN product_id % 3 <> 0 THEN 50
    WHEN product_id % 2 <> 0 THEN 20
    ELSE 10
END

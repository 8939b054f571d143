CASE 0 WHEN product_id % 7 THEN 25 WHEN product_id % 5 THEN 20 WHEN product_id % 3 THEN 10 ELSE 0 END

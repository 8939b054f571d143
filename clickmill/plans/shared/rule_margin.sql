CASE 0 WHEN product_id % 2 THEN 30 WHEN product_id % 5 THEN 25 WHEN product_id % 3 THEN 15 ELSE 10 END

SELECT *, true AS recounted FROM ({{recounted_day}})
UNION ALL BY NAME
SELECT *, false AS recounted
FROM hourly_totals
WHERE epoch_hour // 24 * 86400000 <> epoch_ms(TIMESTAMP '2025-03-30')

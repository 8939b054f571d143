SELECT referrer, count(*) AS activity_count,
    first(referrer) OVER alike AS usual_spelling, first(count(*)) OVER alike AS usual_count
FROM activities
GROUP BY referrer
WINDOW alike AS (
    PARTITION BY lower(trim(referrer, ' ' || chr(9) || chr(13) || chr(10)))
    ORDER BY count(*) DESC, referrer
)
QUALIFY referrer <> usual_spelling

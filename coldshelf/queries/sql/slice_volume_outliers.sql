WITH live AS (
    SELECT * FROM archive_catalog WHERE deleted_at IS NULL
), usual AS (
    SELECT schemaname, tblname, median(content_rows::double) AS median_rows FROM live GROUP BY ALL HAVING count(*) >= 5
)
SELECT schemaname, tblname, content_date, content_rows, median_rows,
       CASE WHEN content_rows * 5 < median_rows THEN 'low'
            WHEN content_rows > 5 * median_rows THEN 'high' END AS deviation
FROM live JOIN usual USING (schemaname, tblname)
WHERE deviation IS NOT NULL

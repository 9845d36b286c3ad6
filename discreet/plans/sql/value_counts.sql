-- uses screening
SELECT MARITAL_STATUS AS value, count(*) AS count FROM screening WHERE MARITAL_STATUS IS NOT NULL GROUP BY 1

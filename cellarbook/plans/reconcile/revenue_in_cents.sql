-- Merged rows with their revenue as a whole number of cents.
SELECT *, CAST(round(price * total_sales * 100) AS HUGEINT) AS cents FROM merge_sources

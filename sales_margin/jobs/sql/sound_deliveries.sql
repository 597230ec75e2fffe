-- The deliveries that have a sales and an options file, and no fault in either.
SELECT delivery_id
FROM source_files JOIN csv_file_check USING (file_id, dataset)
WHERE dataset IN ('sales', 'options')
GROUP BY delivery_id
HAVING count(DISTINCT dataset) = 2 AND bool_and(verdict = 'ok')

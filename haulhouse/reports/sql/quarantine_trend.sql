-- uses: daily_batches
SELECT load_date, quarantine_reason, count(*) AS quarantined, batch_rows, count(*) / batch_rows AS quarantine_share
FROM (SELECT *, count(*) OVER (PARTITION BY load_date) AS batch_rows FROM daily_batches)
WHERE quarantine_reason IS NOT NULL
GROUP BY load_date, quarantine_reason, batch_rows

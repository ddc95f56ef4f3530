-- uses: screened_versions
SELECT * EXCLUDE (landing_date, quarantine_reason, seniority)
FROM screened_versions WHERE seniority = 1 AND quarantine_reason IS NULL

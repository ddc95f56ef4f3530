SELECT strftime(try_cast(trim(r.pickup_ts) AS TIMESTAMP), 'shipments/%Y/%m/%d') AS folder,
       nullif(COLUMNS(* EXCLUDE (landing_date)), '')
FROM raw_shipments r
WHERE try_cast(trim(r.pickup_ts) AS TIMESTAMP) IS NOT NULL

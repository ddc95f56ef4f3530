-- uses: stream_ping_ingest
SELECT message_id, timezone('UTC', received_at) AS received_at, body,
       CASE left(regexp_replace(coalesce(body, ''), '^\s+', ''), 1)
           WHEN '' THEN 'empty' WHEN '{' THEN 'broken_json' ELSE 'not_an_object' END AS reject_reason
FROM ping_messages ANTI JOIN stream_ping_ingest USING (message_id)

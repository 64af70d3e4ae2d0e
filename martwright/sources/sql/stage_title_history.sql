-- uses: typed_career_events
SELECT record_id, consultant_id, title_id, start_date,
       lead(start_date) OVER career - 1 AS end_date,
       event_type, salary, last_update_ts, end_date IS NULL AS is_current
FROM typed_career_events
WINDOW career AS (PARTITION BY consultant_id ORDER BY start_date NULLS LAST, record_id)

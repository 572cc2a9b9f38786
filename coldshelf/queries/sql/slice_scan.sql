SELECT call_id, schemaname, tblname, started_at, carrier_id, caller, callee, duration_s, charge, answered, note,
       loaded_at
FROM call_records
WHERE started_at::date IN ('2023-12-31', '2024-02-14', '2024-02-28', '2024-02-29')

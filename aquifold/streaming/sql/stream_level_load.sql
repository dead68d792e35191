SELECT code_bss, measured_at, level, depth, received_at
FROM {{timed_readings}}
WHERE received_at <= measured_at + INTERVAL 90 DAY
QUALIFY row_number() OVER (PARTITION BY code_bss, measured_at ORDER BY received_at, level, depth) = 1

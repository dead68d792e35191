SELECT code_bss, measured_at, level, depth, received_at,
       CASE WHEN received_at < DATE '2021-12-01' THEN 'kept'
            WHEN min(received_at) OVER (PARTITION BY code_bss, measured_at) < DATE '2021-12-01' THEN 'updated'
            ELSE 'inserted' END AS action
FROM {{timed_readings}}
QUALIFY row_number() OVER (PARTITION BY code_bss, measured_at ORDER BY received_at DESC, level DESC, depth DESC) = 1

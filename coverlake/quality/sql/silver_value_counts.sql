SELECT table_name, entry.key AS check_name, entry.value AS field_value, count(*) AS cnt
FROM (
    SELECT 'silver_policies' AS table_name, unnest(map_entries(MAP {
        'STATE_VALUES_AFTER': state,
        'RENEWAL_VALUES': renewal_flag,
        'PAY_FREQ_VALUES': payment_frequency,
        'STATUS_VALUES': policy_status,
        'ZIP_BAD_SAMPLES': zip
    })) AS entry
    FROM {{silver_policies}}
    UNION ALL
    SELECT 'silver_claims', unnest(map_entries(MAP {'STATE_VALUES_AFTER': state, 'ZIP_BAD_SAMPLES': zip}))
    FROM {{silver_claims}}
)
WHERE check_name <> 'ZIP_BAD_SAMPLES' OR field_value NOT SIMILAR TO '\d{6}'
GROUP BY table_name, check_name, field_value
QUALIFY check_name <> 'ZIP_BAD_SAMPLES'
    OR row_number() OVER (PARTITION BY table_name, check_name ORDER BY cnt DESC, field_value) <= 10

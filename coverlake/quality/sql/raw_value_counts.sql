SELECT table_name, entry.key AS check_name, entry.value AS field_value, count(*) AS cnt
FROM (
    SELECT 'raw_policies' AS table_name, unnest(map_entries(MAP {
        'RENEWAL_FLAG_VALUES': renewal_flag,
        'POLICY_TYPE_VALUES': policy_type,
        'POLICY_STATUS_VALUES': policy_status,
        'PAYMENT_FREQ_VALUES': payment_frequency,
        'MARITAL_STATUS_VALUES': marital_status,
        'AGENCY_REGION_VALUES': agency_region,
        'STATE_VALUES': trim(state, ' ')
    })) AS entry
    FROM raw_policies
    UNION ALL
    SELECT 'raw_claims', unnest(map_entries(MAP {
        'STATUS_VALUES': status,
        'CLAIM_TYPE_VALUES': claim_type,
        'CHANNEL_VALUES': report_channel,
        'STATE_VALUES': trim(state, ' ')
    }))
    FROM raw_claims
)
GROUP BY ALL

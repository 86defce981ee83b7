SELECT *, count(*) AS cnt
FROM (
    SELECT table_name, 'BAD_ZIP_SAMPLES' AS check_name, trim(zip, ' ') AS field_value
    FROM (
        SELECT 'raw_policies' AS table_name, zip FROM raw_policies
        UNION ALL
        SELECT 'raw_claims', zip FROM raw_claims
    )
    WHERE zip NOT SIMILAR TO ' *(\d{6})? *'
    UNION ALL
    SELECT 'raw_policies', 'BAD_SSN_SAMPLES', ssn
    FROM raw_policies
    WHERE ssn NOT SIMILAR TO ' *(\d{3}-\d\d-\d{4})? *'
)
GROUP BY table_name, check_name, field_value
QUALIFY row_number() OVER (PARTITION BY table_name, check_name ORDER BY cnt DESC, field_value)
    <= if(check_name = 'BAD_ZIP_SAMPLES', 20, 10)

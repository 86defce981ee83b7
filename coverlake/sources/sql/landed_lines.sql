SELECT 'policies' AS stage, * FROM policy_file_lines
UNION ALL
SELECT 'claims', * FROM claim_file_lines

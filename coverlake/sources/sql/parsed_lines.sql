SELECT 'policies' AS stage, file_name, line_no, reason, line_text FROM {{parsed_policy_lines}}
UNION ALL
SELECT 'claims', file_name, line_no, reason, line_text FROM {{parsed_claim_lines}}

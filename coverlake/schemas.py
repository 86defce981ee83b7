"""Column names and the fixed schemas of the input tables."""

POLICY_FIELDS = (
    "policy_number",
    "customer_id",
    "first_name",
    "last_name",
    "ssn",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip",
    "policy_type",
    "effective_date",
    "expiration_date",
    "annual_premium",
    "payment_frequency",
    "renewal_flag",
    "policy_status",
    "marital_status",
    "agent_id",
    "agency_name",
    "agency_region",
)

CLAIM_FIELDS = (
    "claim_id",
    "policy_number",
    "customer_id",
    "state",
    "city",
    "zip",
    "claim_type",
    "incident_date",
    "fnol_datetime",
    "status",
    "report_channel",
    "total_incurred",
    "total_paid",
)

# Claim fields that are nested under an address in JSON and XML source files.
LOCATION_FIELDS = ("state", "city", "zip")

# Non-null lineage columns added by the loader. Together they uniquely identify a raw row.
LINEAGE = ("_loaded_at", "_source_file", "_row_number")

# Sort key that orders the versions of a record from oldest to latest.
LOAD_ORDER = ("_loaded_at", "_row_number", "_source_file")

LINEAGE_SCHEMA = "_loaded_at timestamp_ntz, _source_file string, _row_number bigint"
LINES_SCHEMA = (
    "file_name string, landed_at timestamp_ntz, line_no bigint, line_text string"
)
FEED_LINES_SCHEMA = (
    "file_name string, feed_name string, line_no bigint, line_text string"
)


def string_schema(fields: tuple[str, ...]) -> str:
    """Build a DDL schema with a string column for each of ``fields``."""
    return ", ".join(f"{name} string" for name in fields)


INPUT_SCHEMAS = {
    "raw_policies": f"{string_schema(POLICY_FIELDS)}, {LINEAGE_SCHEMA}",
    "raw_claims": f"{string_schema(CLAIM_FIELDS)}, {LINEAGE_SCHEMA}",
    "raw_claim_documents": f"raw_data string, {LINEAGE_SCHEMA}",
    "policy_file_lines": LINES_SCHEMA,
    "claim_file_lines": LINES_SCHEMA,
    "claim_batch_files": "file_name string, landed_at timestamp_ntz, content string",
    "feed_file_lines": FEED_LINES_SCHEMA,
    "json_feed_lines": FEED_LINES_SCHEMA,
    "user_role_mapping": "user_name string, role_type string, mapped_id string",
    "region_role_mapping": "role_name string, allowed_region string, _created_at timestamp_ntz",
    "audit_log": (
        "log_id bigint, operation string, target_table string, rows_affected bigint, "
        "status string, error_message string, executed_by string, executed_role string, "
        "executed_at timestamp_ntz"
    ),
}

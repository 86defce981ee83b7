"""Extract claim fields from JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions import documents, exact_json
from coverlake.operators.documents import with_json_fields
from coverlake.schemas import CLAIM_FIELDS, LINEAGE, LOCATION_FIELDS


def claim_paths(address_key: str) -> dict[str, list[str]]:
    """Map each claim field to its JSON path. ``address_key`` varies by feed."""
    return {
        name: [address_key, name] if name in LOCATION_FIELDS else [name]
        for name in CLAIM_FIELDS
    }


def describe_documents(raw_df: DataFrame) -> DataFrame:
    """Return variant documents as JSON strings, with their ``member_count`` and ``claim_id``."""
    json_text = F.col("raw_data").cast("string")
    is_object = documents.is_object("raw_data")
    count_members = exact_json.make_text_udf(
        lambda text: len(exact_json.parse_json_object(text)[0] or ()), "int"
    )
    member_count = F.coalesce(
        count_members(F.when(~is_object, json_text)),
        F.size(F.json_object_keys(json_text)),
    )
    claims_df = with_json_fields(raw_df, "raw_data", {"claim_id": ["claim_id"]})
    result_df = claims_df.withColumns(
        {"raw_data": json_text, "member_count": member_count}
    )
    return result_df.select("raw_data", "member_count", "claim_id", *LINEAGE)

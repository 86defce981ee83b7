"""A scheduled run of both pipelines that incrementally updates every table from new raw rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from coverlake.layers import curated, gold, silver, validated
from coverlake.runtime import Run, run_concurrently
from coverlake.storage import Warehouse


def process_raw_batch(
    warehouse: Warehouse,
    raw_batches: Mapping[str, DataFrame],
    run: Run,
    *,
    is_initial: bool
) -> None:
    """Append each batch in ``raw_batches`` to its raw table and update all downstream tables.

    Runs are idempotent: each table skips writes that it has already committed.
    """
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.table(name).append, df, run.id)
            for name, df in raw_batches.items()
        ),
    )
    run_concurrently(
        warehouse.spark,
        partial(
            _update_gold_policy_tables, warehouse, raw_batches["raw_policies"], run
        ),
        partial(
            _update_gold_claims, warehouse, raw_batches["raw_claims"], run, is_initial
        ),
        partial(
            _curate,
            warehouse,
            raw_batches["raw_policies"],
            raw_batches["raw_claim_documents"],
            run,
        ),
    )


def _update_gold_policy_tables(warehouse: Warehouse, raw: DataFrame, run: Run) -> None:
    """Upsert customers from the new batch, and the other tables from the full silver table."""
    silver_table = warehouse.table(silver.POLICIES)
    silver_table.append(silver.stamp(silver.clean_policies(raw), run), run.id)
    gold.upsert(warehouse, gold.CUSTOMERS, silver_table.read_batch(run.id), run)
    upsert = partial(gold.upsert, warehouse, silver=silver_table.read(), run=run)
    run_concurrently(
        warehouse.spark, partial(upsert, gold.ADDRESSES), partial(upsert, gold.AGENTS)
    )
    upsert(gold.POLICIES)


def _update_gold_claims(
    warehouse: Warehouse, raw: DataFrame, run: Run, is_initial: bool
) -> None:
    """Upsert claims. The initial run keeps each claim's earliest load; later runs update it."""
    silver_table = warehouse.table(silver.CLAIMS)
    silver_table.append(silver.stamp(silver.clean_claims(raw), run), run.id)
    entity = gold.FIRST_LOAD_CLAIMS if is_initial else gold.CLAIMS
    gold.upsert(warehouse, entity, silver_table.read_batch(run.id), run)


def _curate(
    warehouse: Warehouse, raw_policies: DataFrame, documents: DataFrame, run: Run
) -> None:
    validated.take_policies(warehouse, raw_policies, run)
    policies = warehouse.read(validated.POLICIES)
    validated.take_claims(warehouse, documents, policies, run)
    curated.upsert_all(
        warehouse, policies, warehouse.read(validated.CLAIMS), run, hashed=True
    )

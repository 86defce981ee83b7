"""SQL access to a persisted warehouse, with results restricted by each reader's permissions.

Each statement runs in an isolated session and may only query the tables exposed to it. This does
not stop anyone with access to the warehouse directory from reading the files directly, so grant
that access only to the service that runs the statements.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.analytics.live import TableProviders, Portfolio
from coverlake.functions.text import quote_identifier
from coverlake.governance import logins, regions
from coverlake.layers import curated, gold, validated
from coverlake.storage import Warehouse

# Spark SQL functions that can invoke arbitrary JVM methods.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
# Logical plan leaf nodes that don't read from a data source.
_ALLOWED_LEAF_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "UnionLoopRef",
}


def create_reader_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own temp views, and with SQL on files and reflection disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _REFLECTION_FUNCTIONS:
        registry.dropFunction(
            spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    return session


def get_all_tables(warehouse: Warehouse, as_of: date) -> TableProviders:
    """Return every table, view and KPI, unfiltered and unmasked, for warehouse operators."""
    tables = {name: partial(warehouse.read, name) for name in warehouse.table_names()}
    if not tables.keys() >= {
        validated.POLICIES,
        *(entity.table for entity in curated.ENTITIES),
    }:
        return tables
    portfolio = Portfolio.stored_in(warehouse)
    return tables | portfolio.views() | portfolio.kpis(as_of)


def get_tables_for_login(
    warehouse: Warehouse, user_role_mapping: DataFrame, user_name: str
) -> TableProviders:
    """Return the five gold tables secured for ``user_name``; all empty for an unmapped login."""
    grants = logins.get_grants(user_role_mapping, user_name)
    customers, addresses, agents, policies, claims = (
        warehouse.read(entity.table).select(*entity.columns) for entity in gold.ENTITIES
    )
    secured_tables = {
        gold.CUSTOMERS.table: partial(
            logins.visible_customers, customers, policies, grants
        ),
        gold.ADDRESSES.table: partial(
            logins.visible_addresses, addresses, policies, grants
        ),
        gold.AGENTS.table: partial(logins.visible_agents, agents, grants),
        gold.POLICIES.table: partial(logins.visible_policies, policies, grants),
        gold.CLAIMS.table: partial(logins.visible_claims, claims, policies, grants),
    }
    return {
        name: partial(_with_pushdown_barrier, provider, "user_name")
        for name, provider in secured_tables.items()
    }


def get_tables_for_role(
    warehouse: Warehouse, region_role_mapping: DataFrame, role_name: str, as_of: date
) -> TableProviders:
    """Return both views and the eight KPIs over rows visible to the role (none if unmapped)."""
    grants = regions.grants_of(region_role_mapping, role_name)
    roles = regions.get_roles(grants, role_name)
    secured_tables = regions.get_tables_by_role(
        Portfolio.stored_in(warehouse), grants, roles, as_of
    )
    return {
        name: partial(_with_pushdown_barrier, provider, "role_name")
        for name, provider in secured_tables.items()
    }


def run_sql(session: SparkSession, tables: TableProviders, statement: str) -> DataFrame:
    """Run the query ``statement`` against ``tables``.

    The tables must be read through ``session``, which must come from ``create_reader_session``.
    Commands fail to parse. Queries that read any other source or run a script are rejected.
    """
    if session.conf.get("spark.sql.runSQLOnFiles") != "false":
        raise ValueError("Statements run only in a session from reader_session().")
    # Spark executes commands eagerly, so first check that the statement parses as a query.
    session._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    view_names = [name for name in tables if name.lower() in statement.lower()]
    try:
        for name in view_names:
            tables[name]().createOrReplaceTempView(quote_identifier(name))
        result = session.sql(statement)
        _validate_query_plan(
            result._jdf.queryExecution().analyzed(),
            {name.lower() for name in view_names},
        )
        return result
    finally:
        for name in view_names:
            session.catalog.dropTempView(name)


def _with_pushdown_barrier(rows: Callable[[], DataFrame], reader: str) -> DataFrame:
    """Block predicate pushdown with a generator so predicate errors can't leak restricted rows."""
    return rows().drop(reader).select(F.inline(F.array(F.struct("*"))))


def _validate_query_plan(plan: JavaObject, view_names: Collection[str]) -> None:
    node_name = plan.nodeName()
    if node_name == "View":
        is_allowed = plan.desc().identifier().unquotedString().lower() in view_names
    else:
        is_leaf = plan.children().isEmpty()
        is_allowed = (
            node_name in _ALLOWED_LEAF_NODES
            if is_leaf
            else node_name != "ScriptTransformation"
        )
        for subplans in (plan.children(), plan.subqueries()):
            for index in range(subplans.size()):
                _validate_query_plan(subplans.apply(index), view_names)
    if not is_allowed:
        raise PermissionError(
            f"A statement may only query the offered tables; it has a {node_name}."
        )

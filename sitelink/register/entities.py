"""Entity resolution, name history and address enrichment for companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, desc, expr, lit, when

from sitelink.functions.abn import PLACEHOLDER, is_present, without_spaces
from sitelink.functions.dates import register_date
from sitelink.operators.components import connected_components
from sitelink.operators.joins import lookup
from sitelink.operators.rows import ascending, first_per_key
from sitelink.operators.sequences import collapse_runs


def build_name_history(raw_df: DataFrame) -> DataFrame:
    """Return one row per period in which a company (`acn`) held a name; `valid_to` is exclusive."""
    dated_names = raw_df.select(
        col("raw_acn").alias("acn"),
        register_date("raw_name_start").alias("valid_from"),
        col("raw_name").alias("company_name"),
        col("raw_abn").alias("abn"),
        col("raw_current").eqNullSafe("Y").alias("is_current"),
        "src_row",
    ).dropna(subset=["acn", "valid_from", "company_name"])
    daily_names = first_per_key(
        dated_names, ["acn", "valid_from"], [desc("is_current"), "src_row"]
    )
    periods = collapse_runs(
        daily_names.drop("is_current", "src_row"),
        ["acn"],
        ["valid_from"],
        "company_name",
    )
    return periods.selectExpr(
        "acn", "valid_from", "run_end as valid_to", "company_name", "abn"
    )


def extract_aliases(raw_df: DataFrame, entities: DataFrame) -> DataFrame:
    """Return company aliases: former names from the company list and trading names from the bulk extract."""
    former_names = raw_df.filter(~col("raw_current").eqNullSafe("Y")).selectExpr(
        "raw_abn as abn", "'former' as alias_kind", "raw_name as company_name"
    )
    trading_names = entities.selectExpr(
        "abn", "'trading' as alias_kind", "explode(trading_names) as company_name"
    )
    return former_names.union(trading_names).filter(is_present(col("abn")))


def get_latest_addresses(entities: DataFrame) -> DataFrame:
    """Return the latest `state` and four-digit `postcode` for each ABN in the bulk extract."""
    valid_df = entities.filter(
        col("abn").isNotNull() & col("postcode").rlike(r"\A[0-9]{4}\z")
    )
    order_by = [desc("updated"), *ascending("postcode", "state")]
    return first_per_key(valid_df, ["abn"], order_by).select("abn", "state", "postcode")


def with_postcodes(register: DataFrame, entities: DataFrame) -> DataFrame:
    """Enrich the register with bulk extract postcodes where available, and add `postcode_source`."""
    bulk_postcodes = get_latest_addresses(entities).selectExpr(
        "abn", "postcode as bulk_postcode"
    )
    source = "case when bulk_postcode is not null then 'bulk' when postcode is not null then 'kept' else 'none' end"
    return (
        lookup(register, bulk_postcodes, "abn")
        .withColumns(
            {
                "postcode_source": expr(source),
                "postcode": coalesce("bulk_postcode", "postcode"),
            }
        )
        .drop("bulk_postcode")
    )


def cluster_entities(raw_df: DataFrame) -> DataFrame:
    """Cluster rows connected by shared ABNs or ACNs, identifying each cluster by its lowest `src_row`.

    Identifiers are the graph's nodes and each row is an edge between its ABN and ACN, so a hot key shared by
    a third of all rows is still a single node.
    """

    def build_node_id(prefix: str, column: str) -> Column:
        identifier = without_spaces(column)
        return when(~identifier.isin("", PLACEHOLDER), concat(lit(prefix), identifier))

    abn = build_node_id("b", "raw_abn")
    acn = build_node_id("c", "raw_acn")
    edges = raw_df.select(abn.alias("src"), acn.alias("dst")).dropna().distinct()
    row_nodes = raw_df.select(
        "src_row", coalesce(abn, acn, concat(lit("r"), "src_row")).alias("node")
    )
    clustered = lookup(row_nodes, connected_components(edges), "node").select(
        "src_row", coalesce("component", "node").alias("entity")
    )
    cluster_stats = clustered.groupBy("entity").agg(
        F.min("src_row").alias("entity_row"), count("*").alias("n_rows")
    )
    return lookup(clustered, cluster_stats, "entity", "inner").drop("entity")

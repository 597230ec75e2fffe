"""Sales star schema: a fact table and dimensions with surrogate keys that are stable across loads."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.fingerprints import FILING, with_filing
from sales_margin.jobs.incremental import REFRESH_FROM
from sales_margin.operators.arrivals import find_new_sales
from sales_margin.operators.costing import apply_costs, first_costs
from sales_margin.operators.joins import join_lookup, join_skewed
from sales_margin.operators.ordered import number_rows
from sales_margin.operators.vehicle_lines import VEHICLE_LINE_COLUMNS, with_vehicle_line
from sales_margin.schemas import ENRICHED_SALE_SCHEMA, SALE_SCHEMA, conform_to_schema
from sales_margin.sources.batch_tables import BatchTable
from sales_margin.sources.scratch import new_scratch_path, store, store_bulk
from sales_margin.sources.tables import read_table

# Maps each dimension to the sales column that holds its natural key.
DIMENSIONS = {"vehicle": "vin", "option": "options_code", "model": "model_code"}

_KEYS = {f"{name}_key": "bigint" for name in DIMENSIONS}
_MEASURES = {
    name: dtype
    for name, dtype in ENRICHED_SALE_SCHEMA.items()
    if name not in DIMENSIONS.values()
}


@dataclass(frozen=True)
class SalesMart:
    """Append-only fact and dimension tables under ``root``. Surrogate keys never change.

    Dimensions are written before facts. An interrupted load can safely be retried.
    """

    spark: SparkSession
    root: str

    def load(
        self,
        load_id: int,
        sales: DataFrame,
        cost_sheet: DataFrame,
        vehicle_lines: DataFrame,
    ) -> int:
        """Load new raw sales and their new dimension members, and return the number of facts added.

        Null and the empty string are treated as regular dimension members.

        Raises:
            RuntimeError: if a fact does not match exactly one row in every dimension. No facts
                are committed in that case.
        """
        if self.facts.holds(load_id):
            return 0
        new_sales = find_new_sales(sales, self.facts.read()).select(*SALE_SCHEMA)
        costed = store_bulk(
            apply_costs(
                new_sales,
                first_costs(cost_sheet),
                like=conform_to_schema(sales, SALE_SCHEMA),
            )
        )
        self._add_members(load_id, costed, vehicle_lines)
        facts = with_filing(self._with_dimensions(costed, DIMENSIONS))
        expected_count = costed.count()

        def validate_facts(written: DataFrame) -> None:
            if (
                not written.count()
                == written.dropna(subset=list(_KEYS)).count()
                == expected_count
            ):
                raise RuntimeError(
                    f"a sale of load {load_id} lacks one row in each dimension"
                )

        self.facts.append(load_id, facts, validate_facts)
        return expected_count

    def read(self) -> DataFrame:
        """Return all facts with their surrogate keys and dimension attributes."""
        joined = self._with_dimensions(self.facts.read(), dict(zip(DIMENSIONS, _KEYS)))
        return joined.select(*_KEYS, *ENRICHED_SALE_SCHEMA, *VEHICLE_LINE_COLUMNS)

    @property
    def facts(self) -> BatchTable:
        schema = {**_KEYS, **_MEASURES, **FILING}
        return BatchTable(
            self.spark, f"{self.root}/facts", schema, ["sale_month"], gathered=False
        )

    def dimension(self, name: str) -> BatchTable:
        attributes = [
            DIMENSIONS[name],
            *(VEHICLE_LINE_COLUMNS if name == "model" else ()),
        ]
        schema = {f"{name}_key": "bigint", **dict.fromkeys(attributes, "string")}
        return BatchTable(self.spark, f"{self.root}/{name}", schema)

    def _with_dimensions(
        self, stored_df: DataFrame, join_keys: dict[str, str]
    ) -> DataFrame:
        """Join each dimension on its join key. Only the vehicle join shuffles every row."""
        joined = stored_df
        for name in ("option", "model"):
            joined = join_skewed(
                joined, self.dimension(name).read(), [join_keys[name]], like=stored_df
            )
        return join_lookup(
            joined, self.dimension("vehicle").read(), [join_keys["vehicle"]]
        )

    def _add_members(
        self, load_id: int, sales: DataFrame, vehicle_lines: DataFrame
    ) -> None:
        """Append new members to all dimensions, with keys from one sequence above the current max."""

        def build_member_columns(name: str) -> list:
            return [
                F.lit(name).alias("dimension"),
                F.col(DIMENSIONS[name]).alias("member"),
            ]

        dimension_dfs = (
            self.dimension(name)
            .read()
            .select(*build_member_columns(name), F.col(f"{name}_key").alias("key"))
            for name in DIMENSIONS
        )
        existing = reduce(DataFrame.unionByName, dimension_dfs)
        incoming = sales.select(
            F.inline(
                F.array(*(F.struct(*build_member_columns(name)) for name in DIMENSIONS))
            )
        )
        new_members = join_lookup(
            incoming.distinct(), existing, incoming.columns, "left_anti"
        )
        next_key = 1 + (existing.agg(F.max("key")).first()[0] or 0)
        numbered = store(number_rows(new_members, incoming.columns, "key"))
        for name, natural_key in DIMENSIONS.items():
            members = numbered.filter(F.col("dimension") == name).select(
                (F.col("key") + next_key).alias(f"{name}_key"),
                F.col("member").alias(natural_key),
            )
            enriched = (
                with_vehicle_line(members, vehicle_lines)
                if name == "model"
                else members
            )
            self.dimension(name).append(load_id, enriched)


def sales_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new mart in two loads split by arrival date, and return the denormalized facts."""
    tables = ("option_sales", "option_costs", "vehicle_lines")
    sales, *lookups = (read_table(spark, data_dir, name) for name in tables)
    mart = SalesMart(spark, new_scratch_path(spark, "mart"))
    before_cutoff = F.col("received_on") < REFRESH_FROM
    for load_id, load_filter in enumerate([before_cutoff, ~before_cutoff]):
        mart.load(load_id, sales.filter(load_filter), *lookups)
    return mart.read()

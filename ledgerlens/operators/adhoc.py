"""Ad-hoc metric-by-dimension queries with validation before any plan is built."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.analytics import grain_bucket
from ledgerlens.operators.scope import coerce_bool, coerce_float, coerce_ts, ts_lit

# metric -> (aggregate, display label, display format)
METRICS = {
    "revenue": (lambda: F.sum("total_amount"), "Total Revenue", "currency"),
    "orders": (lambda: F.count(F.lit(1)), "Orders", "number"),
    "avg_order": (lambda: F.avg("total_amount"), "Average Order Value", "currency"),
    "avg_discount": (lambda: F.avg("discount_percent"), "Average Discount", "percent"),
    "avg_rating": (lambda: F.avg("rating"), "Average Rating", "number"),
    "returning_rate": (lambda: F.avg("is_returning_customer"), "Returning Customer Rate", "percent"),
}

# dimension -> display label
DIMENSIONS = {
    "country": "Country",
    "city": "City",
    "category": "Category",
    "department": "Department",
    "product_name": "Product Name",
    "product_code": "Product Code",
    "payment_method": "Payment Method",
    "tier": "Tier",
    "sales_rep_id": "Sales Rep ID",
    "region_code": "Region Code",
    "order_date": "Order Date",
}

DATE_GRAINS = ["day", "week", "month"]
TEXT_FILTERS = ["country", "city", "category", "department", "payment_method", "tier"]
BOOLEAN_FILTERS = ["is_returning_customer"]
NUMERIC_FILTERS = ["rating", "quantity", "unit_price", "discount_percent", "tax_rate", "total_amount"]
MAX_DIMENSIONS = 3
MAX_LIMIT = 500


@dataclass
class AdHocQuery:
    metrics: list[str]
    dimensions: list[str]
    grain: str = "day"
    filters: dict[str, object] = field(default_factory=dict)
    sort_by: str | None = None
    sort_desc: bool = True
    limit: int = 100
    offset: int = 0

    def validate(self) -> None:
        if not self.metrics:
            raise ValueError("select at least one metric")
        if not self.dimensions:
            raise ValueError("select at least one dimension")
        if len(self.dimensions) > MAX_DIMENSIONS:
            raise ValueError(f"at most {MAX_DIMENSIONS} dimensions")
        bad = [m for m in self.metrics if m not in METRICS]
        if bad:
            raise ValueError(f"unknown metrics {bad}")
        bad = [d for d in self.dimensions if d not in DIMENSIONS]
        if bad:
            raise ValueError(f"unknown dimensions {bad}")
        if self.grain not in DATE_GRAINS:
            raise ValueError(f"unknown grain {self.grain!r}")
        if int(self.limit) > MAX_LIMIT:
            raise ValueError(f"at most {MAX_LIMIT} groups a page; the rest can be had by `offset`")
        for name in self.filters:
            if name not in TEXT_FILTERS + BOOLEAN_FILTERS + NUMERIC_FILTERS + ["order_date"]:
                raise ValueError(f"unknown filter {name!r}")

    @property
    def page_limit(self) -> int:
        return max(1, int(self.limit))

    @property
    def page_offset(self) -> int:
        return max(0, int(self.offset))

    def sort_key(self) -> str:
        keys = self.metrics + self.dimensions
        return self.sort_by if self.sort_by in keys else self.metrics[0]

    def columns(self) -> list[dict]:
        """Column metadata of the result: key, label, role and format."""
        out = [{"key": d, "label": DIMENSIONS[d], "role": "dimension", "format": "date" if d == "order_date" else "text"}
               for d in self.dimensions]
        out += [{"key": m, "label": METRICS[m][1], "role": "metric", "format": METRICS[m][2]} for m in self.metrics]
        return out


def filter_predicate(filters: dict[str, object]) -> Column:
    """Text: value or list (trimmed, blanks dropped); flags; numbers: {gte/min, lte/max} or exact; dates {from/start, to/end}."""
    cond = F.lit(True)
    for name, value in filters.items():
        if name in TEXT_FILTERS:
            values = value if isinstance(value, (list, tuple, set)) else [value]
            values = [str(v).strip() for v in values if v is not None and str(v).strip() != ""]
            if values:
                cond = cond & F.col(name).isin(*values)
        elif name in BOOLEAN_FILTERS:
            b = coerce_bool(value)
            if b is not None:
                cond = cond & (F.col(name) == F.lit(b))
        elif name in NUMERIC_FILTERS:
            if isinstance(value, dict):
                lo = coerce_float(value.get("gte", value.get("min")))
                hi = coerce_float(value.get("lte", value.get("max")))
                if lo is not None:
                    cond = cond & (F.col(name) >= F.lit(lo))
                if hi is not None:
                    cond = cond & (F.col(name) <= F.lit(hi))
            else:
                v = coerce_float(value)
                if v is not None:
                    cond = cond & (F.col(name) == F.lit(v))
        elif name == "order_date" and isinstance(value, dict):
            start = coerce_ts(value.get("from", value.get("start")))
            end = coerce_ts(value.get("to", value.get("end")))
            if start is not None:
                cond = cond & (F.col("order_date") >= ts_lit(start))
            if end is not None:
                cond = cond & (F.col("order_date") <= ts_lit(end))
    return cond


def grouped(facts: DataFrame, q: AdHocQuery) -> DataFrame:
    """All groups of an ad-hoc query (no sort, no paging). Filters use stored columns."""
    q.validate()
    rows = facts.filter(filter_predicate(q.filters))
    keys = [
        grain_bucket(q.grain, F.col("order_date")).alias("order_date") if d == "order_date" else F.col(d)
        for d in q.dimensions
    ]
    return rows.groupBy(*keys).agg(*[METRICS[m][0]().alias(m) for m in q.metrics])


def ordering(q: AdHocQuery) -> list[Column]:
    key = q.sort_key()
    first = F.col(key).desc_nulls_last() if q.sort_desc else F.col(key).asc_nulls_last()
    return [first] + [F.col(d).asc_nulls_last() for d in q.dimensions if d != key]


def run(facts: DataFrame, q: AdHocQuery) -> DataFrame:
    """One page of an ad-hoc query: groups sorted, then offset and limit applied."""
    return grouped(facts, q).orderBy(*ordering(q)).offset(q.page_offset).limit(q.page_limit)


def page_state(facts: DataFrame, q: AdHocQuery) -> DataFrame:
    """Rows returned, whether more exist after the page, and the number of groups.

    Only offset+limit+1 groups are kept in order (a top-k), which is the
    next-page test; the group count is a separate count of the same groups,
    which are kept (they are aggregates, far smaller than the rows) so the
    rows are read once.
    """
    g = grouped(facts, q).persist(StorageLevel.MEMORY_AND_DISK)
    end = q.page_offset + q.page_limit
    top = g.orderBy(*ordering(q)).limit(end + 1)
    w = Window.orderBy(*ordering(q))
    pos = top.withColumn("_pos", F.row_number().over(w))
    window_stats = pos.agg(
        F.count_if((F.col("_pos") > q.page_offset) & (F.col("_pos") <= end)).alias("returned"),
        F.max(F.col("_pos") > end).alias("has_more"),
    )
    total = g.agg(F.count(F.lit(1)).alias("total_groups"))
    return window_stats.crossJoin(total).select(
        F.col("returned").cast("bigint"),
        F.coalesce(F.col("has_more"), F.lit(False)).alias("has_more"),
        F.col("total_groups").cast("bigint"),
    )


def pivot(facts: DataFrame, row_dim: str, col_dim: str, col_values: list[str], metric: str = "revenue") -> DataFrame:
    """Two-dimension pivot in long form: every (row value, column value) cell, missing cells 0."""
    agg = METRICS[metric][0]()
    wide = (
        facts.withColumn(row_dim, F.coalesce(F.col(row_dim), F.lit("Unknown")))
        .groupBy(row_dim)
        .pivot(col_dim, col_values)
        .agg(agg)
        .fillna(0.0, subset=col_values)
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(v).alias(col_dim), F.col(f"`{v}`").cast("double").alias(metric))
                                  for v in col_values]))
    return wide.select(row_dim, stacked.alias("_c")).select(row_dim, f"_c.{col_dim}", f"_c.{metric}")


def export_csv(result: DataFrame, q: AdHocQuery, path: str) -> None:
    """Write a result as CSV with display labels as header and every field quoted."""
    labels = {c["key"]: c["label"] for c in q.columns()}
    out = result.select(*[F.col(c).alias(labels.get(c, c)) for c in result.columns])
    (out.coalesce(1).write.mode("overwrite").option("header", True).option("quoteAll", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


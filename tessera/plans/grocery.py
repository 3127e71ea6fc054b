"""Grocery catalogue: store-brand share and price position.

A scraped grocery catalogue lists one row per product listing. The questions
are how much of each department the store's own brand holds, and whether the
store brand is priced below other brands in the same department.

Raw categories are dirty (mixed case, blanks and tabs around them, older
spellings). Two normalisations are used:

* *raw category*: the text stripped and upper-cased (NULL stays its own group);
* *canonical category*: the raw category looked up in the department map
  below; unknown spellings map to NULL and drop out of department results.

Every aggregate here is a single ``groupBy`` over one scan, so the plan is
scan -> partial aggregate -> shuffle of a few rows per department -> final
aggregate, whatever the catalogue size. A hot brand or department only grows
the map-side partial aggregate, never one reducer's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import blank_to_null, classify_patterns, format_percent, recode, strip_text
from tessera.operators.aggregates import pivot_measure, share_of_total
from tessera.operators.profiling import profile_missing
from tessera.sources import read_table
from tessera.sources.tables import run_dir, write_table

# Canonical departments, spelled as the catalogue's own department list.
CANONICAL_CATEGORIES = (
    "WINE BEER SPIRITS",
    "DAIRY AND EGGS",
    "DAIRY AND BUTTER",
    "MEAT",
    "FROZEN FOODS",
    "SUPPLEMENTS",
    "SNACKS CHIPS SALSAS AND DIPS",
    "SEAFOOD",
    "PRODUCE",
    "PREPARED FOODS",
    "PANTRY ESSENTIALS",
    "LIFESTYLE",
    "FLORAL",
    "DESSERTS",
    "BREAD ROLLS AND BAKERY",
    "BODY CARE",
    "BEVERAGES",
    "BEAUTY",
)

# Older department spellings and the canonical department each one means.
CATEGORY_ALIASES = {
    "FROZEN FOOD": "FROZEN FOODS",
    "SNACKS CHIPS SALSAS DIPS": "SNACKS CHIPS SALSAS AND DIPS",
    "BREAD ROLL AND BAKERY": "BREAD ROLLS AND BAKERY",
}

DEPARTMENT_MAP = {**{c: c for c in CANONICAL_CATEGORIES}, **CATEGORY_ALIASES}

# Brand text marking the store's own brand (case ignored, matched anywhere in BRAND).
STORE_BRAND_PATTERNS = (("%HARVEST LANE MARKET%", "store_brand"), ("%24%", "store_brand"))

STORE_BRAND = "store_brand"
OTHER_BRAND = "other_brand"


def canonical_category(c: Column | str = "CATEGORY") -> Column:
    """Canonical department of a raw CATEGORY value, NULL when unmapped."""
    return recode(c, DEPARTMENT_MAP)


def raw_category(c: Column | str = "CATEGORY") -> Column:
    """CATEGORY stripped of surrounding white space and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(strip_text(col))


def brand_class(c: Column | str = "BRAND") -> Column:
    """``store_brand`` when BRAND carries a store-brand marker, else ``other_brand``."""
    return classify_patterns(c, STORE_BRAND_PATTERNS, OTHER_BRAND)


def _round_price(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(16,2)")


def store_brand_price_position(products: DataFrame) -> DataFrame:
    """Every store-brand listing with the prices of other brands in its subcategory and price unit.

    Listings are never paired. Other brands are counted by price, and running counts over the distinct
    prices of a group give each store-brand price its place and the group its median.
    """
    group = ["subcategory", "price_unit"]
    listed = products.distinct().select(
        F.col("ID").alias("product_id"), F.col("PRODUCT_NAME").alias("product_name"), F.col("SUBCATEGORY").alias("subcategory"),
        F.col("PRICE_UNIT").alias("price_unit"), F.col("REGULAR_PRICE").alias("regular_price"),
        (brand_class("BRAND") == STORE_BRAND).alias("own"),
    ).where(
        F.col("regular_price").isNotNull() & blank_to_null("subcategory").isNotNull() & blank_to_null("price_unit").isNotNull()
    )
    prices = listed.groupBy(*group, "regular_price").agg(F.count_if(~F.col("own")).alias("others"))
    ascending = Window.partitionBy(*group).orderBy("regular_price")
    whole = Window.partitionBy(*group)
    up_to = prices.select(
        *group, "regular_price", "others",
        F.sum("others").over(ascending).alias("reached"), F.sum("others").over(whole).alias("competitors"),
    )

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("reached") >= rank, F.col("regular_price"))).over(whole).cast("double")

    # the middle value, or the two of them
    low, high = F.floor((F.col("competitors") + 1) / 2), F.floor((F.col("competitors") + 2) / 2)
    placed = up_to.select(
        *group, "regular_price", "competitors", (F.col("reached") - F.col("others")).alias("cheaper"),
        F.when(F.col("competitors") > 0, (at_rank(low) + at_rank(high)) / 2).alias("median_price"),
    )
    return listed.where("own").join(placed, [*group, "regular_price"]).select(
        "product_id", "product_name", *group, "regular_price", "competitors", "cheaper", "median_price"
    )


def category_canonical_map(products: DataFrame) -> DataFrame:
    """Each distinct stored CATEGORY value with the canonical department it maps to."""
    return (
        products.select(F.col("CATEGORY").alias("raw_category"))
        .distinct()
        .select("raw_category", canonical_category("raw_category").alias("canonical_category"))
    )


def product_brand_class(products: DataFrame) -> DataFrame:
    """Every listing with its brand class; repeated listings are kept."""
    return products.select(
        F.col("ID").alias("product_id"), F.col("BRAND").alias("brand"), brand_class().alias("brand_class")
    )


def catalogue_table(products: DataFrame) -> DataFrame:
    """One clean row per distinct listing with a known department; blank texts become NULL."""
    text = {c: blank_to_null(c).alias(c.lower()) for c in ("SUBCATEGORY", "PRODUCT_NAME", "BRAND", "PRICE_UNIT")}
    return (
        products.where(canonical_category().isNotNull())
        .select(
            F.col("ID").alias("product_id"), canonical_category().alias("department"), text["SUBCATEGORY"],
            text["PRODUCT_NAME"], text["BRAND"], brand_class().alias("brand_class"),
            F.col("REGULAR_PRICE").alias("regular_price"), F.col("SALE_PRICE").alias("sale_price"),
            text["PRICE_UNIT"], F.col("SCRAPED_AT").alias("scraped_at"),
        )
        .distinct()
    )


def listings_without_department(products: DataFrame) -> DataFrame:
    """The stored listings that :func:`catalogue_table` leaves out."""
    return products.where(canonical_category().isNull())


def category_catalogue_share(products: DataFrame) -> DataFrame:
    """Rows and percent share of the catalogue per raw category."""
    counted = products.groupBy(raw_category().alias("raw_category")).agg(F.count(F.lit(1)).alias("row_count"))
    return share_of_total(counted, "row_count", "share_pct", scale=100.0, digits=2)


def store_brand_share(products: DataFrame) -> DataFrame:
    """Store-brand listings per canonical department and their share of identified listings.

    ``store_brand_count`` counts store-brand rows whatever their ID;
    ``total_count`` counts rows with a non-NULL ID. Departments without a
    store-brand row are omitted; rows sort by the numeric share, highest first.
    """
    is_store = brand_class() == F.lit(STORE_BRAND)
    agg = (
        products.select(canonical_category().alias("category"), is_store.alias("is_store"), "ID")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count_if(F.col("is_store")).alias("store_brand_count"),
            F.count("ID").alias("total_count"),
        )
        .where(F.col("store_brand_count") > 0)
    )
    return _format_share(agg).orderBy(F.desc_nulls_last("pct"), F.asc("category")).drop("pct")


def _format_share(agg: DataFrame) -> DataFrame:
    pct = F.try_divide(F.col("store_brand_count") * F.lit(100.0), F.col("total_count"))
    return agg.select(
        "category",
        F.lit(STORE_BRAND).alias("brand_class"),
        "store_brand_count",
        "total_count",
        format_percent(pct).alias("store_brand_percentage"),
        pct.alias("pct"),
    )


def category_brand_average_price(products: DataFrame) -> DataFrame:
    """Mean regular price (half up, 2 decimals) per raw category and brand class."""
    return products.groupBy(
        raw_category().alias("raw_category"), brand_class().alias("brand_class")
    ).agg(_round_price(F.avg("REGULAR_PRICE")).alias("avg_price"))


def category_price_pivot(products: DataFrame) -> DataFrame:
    """Store-brand and other-brand mean price side by side, one row per raw category."""
    classed = products.select(
        raw_category().alias("raw_category"), brand_class().alias("brand_class"), "REGULAR_PRICE"
    )
    wide = pivot_measure(
        classed, ["raw_category"], "brand_class", [STORE_BRAND, OTHER_BRAND], F.avg("REGULAR_PRICE")
    )
    return wide.select(
        "raw_category",
        _round_price(F.col(STORE_BRAND)).alias("store_brand_avg_price"),
        _round_price(F.col(OTHER_BRAND)).alias("other_brand_avg_price"),
    )


def category_pricing_strategy(products: DataFrame) -> DataFrame:
    """Whether the rounded store-brand mean price is strictly below the other brands'."""
    pivot = category_price_pivot(products)
    both = pivot.where(
        F.col("raw_category").isNotNull()
        & F.col("store_brand_avg_price").isNotNull()
        & F.col("other_brand_avg_price").isNotNull()
    )
    return both.select(
        "raw_category",
        F.col("store_brand_avg_price").alias("avg_price_store_brand"),
        F.col("other_brand_avg_price").alias("avg_price_other_brand"),
        F.when(
            F.col("store_brand_avg_price") < F.col("other_brand_avg_price"), F.lit("price differentiation")
        )
        .otherwise(F.lit("no price differentiation"))
        .alias("pricing_strategy"),
    )


def catalogue_missing_profile(products: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) and blank counts per catalogue column."""
    return profile_missing(products).select("column_name", "missing_count", "missing_fraction", "blank_count")


def catalogue_duplicate_listings(products: DataFrame) -> DataFrame:
    """Product ids listed more than once, with how many distinct full rows they have.

    Full rows are first collapsed with a ``groupBy`` on every column (NULLs
    compare equal there), so one hot id never brings all its copies to one
    task before they are counted.
    """
    cols = [F.col(f"`{c}`") for c in products.columns]
    copies = products.where(F.col("ID").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy(F.col("ID").alias("product_id"))
        .agg(F.sum("n").alias("listing_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("listing_count") > 1)
    )


# --- jobs over a folder of raw tables -------------------------------------------------


def _products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grocery_products")


def store_brand_price_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_brand_price_position(read_table(spark, base_dir, "grocery_products"))


STORE_BRAND_PRICE_POSITION_SQL = r"""
WITH p AS (
  SELECT *, coalesce(upper(BRAND) LIKE '%HARVEST LANE MARKET%' OR BRAND LIKE '%24%', false) AS own
  FROM (SELECT DISTINCT * FROM grocery_products)
  WHERE REGULAR_PRICE IS NOT NULL AND regexp_matches(SUBCATEGORY, '\S') AND regexp_matches(PRICE_UNIT, '\S')
),
s AS (SELECT row_number() OVER () AS r, * FROM p WHERE own)
SELECT any_value(s.ID) AS product_id, any_value(s.PRODUCT_NAME) AS product_name, any_value(s.SUBCATEGORY) AS subcategory,
  any_value(s.PRICE_UNIT) AS price_unit, any_value(s.REGULAR_PRICE) AS regular_price, count(o.own) AS competitors,
  count(*) FILTER (o.REGULAR_PRICE < s.REGULAR_PRICE) AS cheaper, median(o.REGULAR_PRICE::DOUBLE) AS median_price
FROM s LEFT JOIN p o ON NOT o.own AND o.SUBCATEGORY = s.SUBCATEGORY AND o.PRICE_UNIT = s.PRICE_UNIT
GROUP BY s.r
"""


def category_canonical_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_canonical_map(_products(spark, base_dir))


def catalogue_table_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean catalogue, and beside it the listings without a department; return the catalogue."""
    products = _products(spark, base_dir)
    folder = run_dir(spark, "catalogue")
    write_table(listings_without_department(products), f"{folder}/without_department")
    return write_table(catalogue_table(products), f"{folder}/catalogue")


def product_brand_class_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_brand_class(_products(spark, base_dir))


def category_catalogue_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_catalogue_share(_products(spark, base_dir))


def store_brand_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_brand_share(_products(spark, base_dir))


def category_brand_average_price_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_brand_average_price(_products(spark, base_dir))


def category_price_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_price_pivot(_products(spark, base_dir))


def category_pricing_strategy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_pricing_strategy(_products(spark, base_dir))


def catalogue_missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_missing_profile(_products(spark, base_dir))


def catalogue_duplicate_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_duplicate_listings(_products(spark, base_dir))


# --- DuckDB statements of the same results, used as independent checks ----------------

_DUCK_RAW_CATEGORY = r"upper(regexp_replace(CATEGORY, '^\s+|\s+$', '', 'g'))"
_DUCK_BRAND_CLASS = (
    "CASE WHEN BRAND ILIKE '%HARVEST LANE MARKET%' OR BRAND ILIKE '%24%' "
    "THEN 'store_brand' ELSE 'other_brand' END"
)
_DUCK_CANONICAL = (
    "CASE WHEN rc IN ("
    + ", ".join(f"'{c}'" for c in CANONICAL_CATEGORIES)
    + ") THEN rc "
    + " ".join(f"WHEN rc = '{k}' THEN '{v}'" for k, v in CATEGORY_ALIASES.items())
    + " END"
)

CATEGORY_CANONICAL_MAP_SQL = f"""
SELECT raw_category, {_DUCK_CANONICAL} AS canonical_category
FROM (SELECT DISTINCT CATEGORY AS raw_category, {_DUCK_RAW_CATEGORY} AS rc FROM grocery_products)
"""

def _duck_blank(c: str) -> str:
    return rf"CASE WHEN regexp_replace({c}, '[\s\x{{00A0}}]', '', 'g') = '' THEN NULL ELSE {c} END"


CATALOGUE_TABLE_BUILD_SQL = f"""
SELECT DISTINCT ID AS product_id, {_DUCK_CANONICAL} AS department, {_duck_blank("SUBCATEGORY")} AS subcategory,
  {_duck_blank("PRODUCT_NAME")} AS product_name, {_duck_blank("BRAND")} AS brand, {_DUCK_BRAND_CLASS} AS brand_class,
  REGULAR_PRICE AS regular_price, SALE_PRICE AS sale_price, {_duck_blank("PRICE_UNIT")} AS price_unit,
  SCRAPED_AT AT TIME ZONE 'UTC' AS scraped_at
FROM (SELECT *, {_DUCK_RAW_CATEGORY} AS rc FROM grocery_products) WHERE {_DUCK_CANONICAL} IS NOT NULL
"""

PRODUCT_BRAND_CLASS_SQL = f"""
SELECT ID AS product_id, BRAND AS brand, {_DUCK_BRAND_CLASS} AS brand_class FROM grocery_products
"""

CATEGORY_CATALOGUE_SHARE_SQL = f"""
SELECT raw_category, row_count,
       CAST(round(100.0 * row_count / sum(row_count) OVER (), 2) AS DOUBLE) AS share_pct
FROM (SELECT {_DUCK_RAW_CATEGORY} AS raw_category, count(*) AS row_count
      FROM grocery_products GROUP BY 1)
"""

STORE_BRAND_SHARE_SQL = f"""
WITH p AS (
  SELECT {_DUCK_CANONICAL} AS category, brand_class, ID
  FROM (SELECT {_DUCK_RAW_CATEGORY} AS rc, {_DUCK_BRAND_CLASS} AS brand_class, ID FROM grocery_products)
), g AS (
  SELECT category, count(*) FILTER (WHERE brand_class = 'store_brand') AS store_brand_count,
         count(ID) AS total_count
  FROM p WHERE category IS NOT NULL GROUP BY category
)
SELECT category, 'store_brand' AS brand_class, store_brand_count, total_count,
       CAST(CAST(100.0 * store_brand_count / total_count AS DECIMAL(38, 2)) AS VARCHAR) || '%'
         AS store_brand_percentage
FROM g WHERE store_brand_count > 0
ORDER BY 100.0 * store_brand_count / total_count DESC, category
"""

CATEGORY_BRAND_AVERAGE_PRICE_SQL = f"""
SELECT {_DUCK_RAW_CATEGORY} AS raw_category, {_DUCK_BRAND_CLASS} AS brand_class,
       CAST(round(avg(REGULAR_PRICE), 2) AS DECIMAL(16, 2)) AS avg_price
FROM grocery_products GROUP BY 1, 2
"""

CATEGORY_PRICE_PIVOT_SQL = f"""
SELECT raw_category,
  CAST(round(avg(REGULAR_PRICE) FILTER (WHERE bc = 'store_brand'), 2) AS DECIMAL(16, 2)) AS store_brand_avg_price,
  CAST(round(avg(REGULAR_PRICE) FILTER (WHERE bc = 'other_brand'), 2) AS DECIMAL(16, 2)) AS other_brand_avg_price
FROM (SELECT {_DUCK_RAW_CATEGORY} AS raw_category, {_DUCK_BRAND_CLASS} AS bc, REGULAR_PRICE
      FROM grocery_products)
GROUP BY raw_category
"""

CATEGORY_PRICING_STRATEGY_SQL = f"""
SELECT raw_category, s AS avg_price_store_brand, o AS avg_price_other_brand,
       CASE WHEN s < o THEN 'price differentiation' ELSE 'no price differentiation' END AS pricing_strategy
FROM (
  SELECT raw_category,
    CAST(round(avg(REGULAR_PRICE) FILTER (WHERE bc = 'store_brand'), 2) AS DECIMAL(16, 2)) AS s,
    CAST(round(avg(REGULAR_PRICE) FILTER (WHERE bc = 'other_brand'), 2) AS DECIMAL(16, 2)) AS o
  FROM (SELECT {_DUCK_RAW_CATEGORY} AS raw_category, {_DUCK_BRAND_CLASS} AS bc, REGULAR_PRICE
        FROM grocery_products)
  GROUP BY raw_category
) WHERE raw_category IS NOT NULL AND s IS NOT NULL AND o IS NOT NULL
"""

CATALOGUE_DUPLICATE_LISTINGS_SQL = """
SELECT ID AS product_id, CAST(sum(n) AS BIGINT) AS listing_count, count(*) AS distinct_rows
FROM (SELECT ID, CATEGORY, SUBCATEGORY, PRODUCT_NAME, BRAND, REGULAR_PRICE, SALE_PRICE, PRICE_UNIT,
             SCRAPED_AT, count(*) AS n
      FROM grocery_products WHERE ID IS NOT NULL GROUP BY ALL)
GROUP BY ID HAVING sum(n) > 1
"""

STORE_BRAND_SHARE_STREAM_SQL = STORE_BRAND_SHARE_SQL.replace("'store_brand' AS brand_class, ", "")

# Catalogue columns in stored order, and which of them hold text.
_CATALOGUE_COLUMNS = (
    ("ID", False), ("CATEGORY", True), ("SUBCATEGORY", True), ("PRODUCT_NAME", True), ("BRAND", True),
    ("REGULAR_PRICE", False), ("SALE_PRICE", False), ("PRICE_UNIT", True), ("SCRAPED_AT", False),
)

CATALOGUE_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_fraction, "
    + (
        rf"count(*) FILTER (WHERE regexp_replace({c}, '[\s\x{{00A0}}]', '', 'g') = '')"
        if text
        else "CAST(0 AS BIGINT)"
    )
    + " AS blank_count FROM grocery_products"
    for c, text in _CATALOGUE_COLUMNS
)


def category_promotion_prices(products: DataFrame) -> DataFrame:
    """Mean regular price and mean price paid per department and brand class, with the share of listings on sale."""
    regular, sale = F.col("REGULAR_PRICE").cast("double"), F.col("SALE_PRICE").cast("double")
    on_sale = F.coalesce(sale < regular, F.lit(False))
    return (
        products.where(regular.isNotNull() & canonical_category().isNotNull())
        .groupBy(canonical_category().alias("department"), brand_class().alias("brand_class"))
        .agg(
            F.count("*").alias("listings"),
            F.avg(on_sale.cast("int")).alias("sale_share"),
            F.avg(regular).alias("mean_regular_price"),
            F.avg(F.when(on_sale, sale).otherwise(regular)).alias("mean_paid_price"),
        )
    )


def category_promotion_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_promotion_prices(_products(spark, base_dir))


CATEGORY_PROMOTION_PRICES_SQL = f"""
WITH p AS (
  SELECT {_DUCK_CANONICAL} AS department, bc AS brand_class, r, s < r AND s IS NOT NULL AS on_sale, s
  FROM (SELECT {_DUCK_RAW_CATEGORY} AS rc, {_DUCK_BRAND_CLASS} AS bc, REGULAR_PRICE::DOUBLE AS r, SALE_PRICE::DOUBLE AS s
        FROM grocery_products WHERE REGULAR_PRICE IS NOT NULL))
SELECT department, brand_class, count(*) AS listings, avg(on_sale::INT) AS sale_share, avg(r) AS mean_regular_price,
  avg(CASE WHEN on_sale THEN s ELSE r END) AS mean_paid_price
FROM p WHERE department IS NOT NULL GROUP BY department, brand_class
"""

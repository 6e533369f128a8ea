"""Catalog documents, shop search requests and the shop's search results.

The shop page reads filters from its URL (brand, category, gender, order, price,
search, stock, page, date), filters the catalog, sorts it and shows a page of ten
products. Here every logged request is answered at once, as a Spark job.

Answering requests by pairing each with every product grows with requests times
products. Instead the catalog is turned into ranked lists, one per filter key
that some request uses:

* each product is expanded into its 32 facet keys (brand, category, gender,
  production date and stock, each either the product's value or "any") and kept
  only where a request uses that key;
* free-text filters are matched through an n-gram index: each search text is
  joined to the products containing its rarest gram and then checked exactly;
* every list is numbered with :func:`clickfold.operators.ranking.group_row_number`,
  which spreads even the list of the whole catalog over many tasks;
* each request then looks up just the ten ranks of its page.

A price ceiling keeps price-sorted lists intact (qualifying products are a prefix
of the price order), so it is applied after the lookup; for id-sorted requests the
ceiling becomes part of the list key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions.text import date_prefix
from clickfold.operators.ranking import group_row_number

PAGE_SIZE = 10
ANY = "all"
ANY_DATE = ""
ANY_STOCK = "*"
IN_STOCK = "Y"
NO_CAP = -1
# Sort orders that keep the ascending page; any other non-empty order re-sorts it descending.
ASCENDING_ORDERS = ("", "asc", "price low")

GROUP_KEYS = ["kb", "kc", "kg", "kd", "ks", "text", "by_price", "cap_key"]
FACET_KEYS = ["kb", "kc", "kg", "kd", "ks"]


# ---------------------------------------------------------------- catalog documents

def product_entities(docs: DataFrame) -> DataFrame:
    """The tracked product fields as the product page sends them with each event."""
    return docs.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("isInStock").alias("is_in_stock"),
        "gender", "category",
        F.col("price.current.value").alias("price"),
        F.get("availableSizes", 0).alias("size"),
        "rating",
        F.col("totalReviewCount").alias("total_reviews"),
        date_prefix(F.col("productionDate")).alias("production_date"),
        F.col("brandName").alias("brand_name"),
    )


def full_stars(rating: Column) -> Column:
    """Stars filled on a five-star scale: the count of i in 0..4 with i < rating."""
    stars = F.least(F.greatest(F.ceil(rating), F.lit(0)), F.lit(5))
    return F.when(rating.isNull() | F.isnan(rating), F.lit(0)).otherwise(stars).cast("int")


def stock_label(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))


def display_fields(docs: DataFrame) -> DataFrame:
    """Derived display values of the product page."""
    return docs.select(
        F.col("id").alias("product_id"),
        full_stars(F.col("rating")).alias("full_stars"),
        stock_label(F.col("isInStock")).alias("stock_label"),
        F.get("availableSizes", 0).alias("default_size"),
        F.when(F.col("availableSizes").isNull(), 0).otherwise(F.size("availableSizes")).cast("int").alias("size_count"),
    )


# ---------------------------------------------------------------- request parsing

def query_pairs(url: Column) -> Column:
    """The URL's query string as an ordered array of decoded (k, v) structs.

    '+' decodes to a space and %XX sequences as UTF-8; a bare key has the value ''.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    pieces = F.filter(F.split(query, "&"), lambda p: p != "")

    def pair(p: Column) -> Column:
        key = F.try_url_decode(F.regexp_extract(p, r"^([^=]*)", 1))
        value = F.when(F.instr(p, "=") > 0, F.try_url_decode(F.regexp_extract(p, r"^[^=]*=(.*)$", 1)))
        return F.struct(key.alias("k"), F.coalesce(value, F.lit("")).alias("v"))

    return F.transform(pieces, pair)


def last_value(pairs: Column, key: str) -> Column:
    """Value of the last occurrence of ``key``, NULL when absent."""
    matching = F.filter(pairs, lambda p: p["k"] == key)
    return F.get(matching, F.size(matching) - 1)["v"]


def has_key(pairs: Column, key: str) -> Column:
    return F.exists(pairs, lambda p: p["k"] == key)


def _nearest_int(digits: Column) -> Column:
    """A whole number's text as an INT; numbers beyond its range become its nearest end."""
    end = F.when(digits.startswith("-"), F.lit(-2**31)).otherwise(F.lit(2**31 - 1)).cast("int")
    return F.coalesce(digits.try_cast("int"), end)


def page_number(text: Column) -> Column:
    """Whole number of the page parameter; 1 if absent, empty, 0 or not whole."""
    parsed = F.when(text.rlike(r"^-?[0-9]+\z"), _nearest_int(text))
    return F.when(parsed.isNull() | (parsed == 0), F.lit(1)).otherwise(parsed)


def iso_day(text: Column) -> Column:
    """'yyyy-MM-ddT00:00:00.000Z' for a valid yyyy-MM-dd calendar date, else ''."""
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    return F.coalesce(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00.000Z")), F.lit(""))


def leading_int(text: Column) -> Column:
    """The leading decimal digits of a text as a number, NULL when there are none."""
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(digits != "", _nearest_int(digits))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Shop URLs parsed into the page's normalized search filter (values kept as given)."""
    q = F.col("q")
    return (requests.select("request_id", query_pairs(F.col("url")).alias("q"))
            .select(
                "request_id",
                F.coalesce(last_value(q, "brand"), F.lit(ANY)).alias("brand"),
                F.coalesce(last_value(q, "category"), F.lit(ANY)).alias("category"),
                F.coalesce(last_value(q, "gender"), F.lit(ANY)).alias("gender"),
                F.coalesce(last_value(q, "order"), F.lit("")).alias("sort_order"),
                F.coalesce(last_value(q, "price"), F.lit(ANY)).alias("price"),
                leading_int(F.coalesce(last_value(q, "price"), F.lit(ANY))).alias("max_price"),
                F.coalesce(last_value(q, "search"), F.lit("")).alias("search"),
                has_key(q, "stock").alias("in_stock"),
                page_number(last_value(q, "page")).alias("page"),
                iso_day(F.coalesce(last_value(q, "date"), F.lit(""))).alias("date"),
            ))


# ---------------------------------------------------------------- catalog search

def catalog_products(docs: DataFrame) -> DataFrame:
    """Search-relevant product columns of the catalog documents."""
    return docs.select(
        F.col("id").alias("product_id"), F.col("price.current.value").alias("price"),
        F.col("name").alias("name"), F.col("brandName").alias("brand"), "category", "gender",
        F.col("productionDate").alias("production"), F.col("isInStock").alias("in_stock"))


def _choices(value: Column, wildcard: str) -> Column:
    """The wildcard plus the value itself when it is a real, distinct value."""
    specific = F.when(value.isNotNull() & (value != F.lit(wildcard)), value)
    return F.filter(F.array(F.lit(wildcard), specific), lambda x: x.isNotNull())


def facet_variants(products: DataFrame) -> DataFrame:
    """Each product under its 32 facet keys (specific value or "any" for each facet)."""
    stock = F.filter(F.array(F.lit(ANY_STOCK), F.when(F.col("in_stock"), F.lit(IN_STOCK))),
                     lambda x: x.isNotNull())
    return (products
            .withColumn("kb", F.explode(_choices(F.col("brand"), ANY)))
            .withColumn("kc", F.explode(_choices(F.col("category"), ANY)))
            .withColumn("kg", F.explode(_choices(F.col("gender"), ANY)))
            .withColumn("kd", F.explode(_choices(F.col("production"), ANY_DATE)))
            .withColumn("ks", F.explode(stock)))


def _grams(text: Column, n: int) -> Column:
    """Distinct substrings of length n of a text (empty for shorter texts)."""
    count = F.length(text) - F.lit(n) + 1
    positions = F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(positions, lambda i: F.substring(text, i, n)))


def text_matches(products: DataFrame, texts: DataFrame) -> DataFrame:
    """(product_id, text) for every lower-cased search text found in a product's
    lower-cased name, brand or category, through a 1-to-3-gram index.

    Only grams a search text could be looked up by (a text of up to three
    characters itself, else its trigrams) are kept from the products' grams, right
    where they are generated, so the index shuffle carries a small fraction of them.
    Each text is then joined to the products holding its rarest gram and checked
    with an exact substring test.
    """
    short = texts.where(F.length("text") <= 3).select("text", F.col("text").alias("gram"))
    trigrams = (texts.where(F.length("text") > 3)
                .select("text", F.explode(_grams(F.col("text"), 3)).alias("gram")))
    wanted = short.unionByName(trigrams).select("gram").distinct()
    fields = F.array(F.lower("name"), F.lower("brand"), F.lower("category"))
    hay = products.select("product_id", F.explode(F.filter(fields, lambda x: x.isNotNull())).alias("field"))
    index = (hay.select("product_id", F.explode(F.flatten(F.array(
        _grams(F.col("field"), 1), _grams(F.col("field"), 2), _grams(F.col("field"), 3)))).alias("gram"))
        .join(wanted, "gram", "left_semi")
        .distinct())
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    rarest = (trigrams.join(freq, "gram", "left")
              .groupBy("text").agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), "gram")).alias("gram")))
    chosen = short.unionByName(rarest)
    candidates = chosen.join(index, "gram").select("text", "product_id").distinct()
    return (candidates.join(hay, "product_id")
            .where(F.col("field").contains(F.col("text")))
            .select("product_id", "text").distinct())


def request_keys(normalized: DataFrame) -> DataFrame:
    """Active requests with the key of the ranked list that answers them.

    Requests on page < 1, or with a price filter that has no number, show nothing.
    """
    cap_active = F.col("price") != F.lit(ANY)
    by_price = F.col("sort_order") != F.lit("")
    return (normalized
            .where((F.col("page") >= 1) & ~(cap_active & F.col("max_price").isNull()))
            .select("request_id",
                    F.col("brand").alias("kb"), F.col("category").alias("kc"), F.col("gender").alias("kg"),
                    F.col("date").alias("kd"),
                    F.when(F.col("in_stock"), F.lit(IN_STOCK)).otherwise(F.lit(ANY_STOCK)).alias("ks"),
                    F.lower("search").alias("text"),
                    by_price.alias("by_price"),
                    F.when(cap_active & ~by_price, F.col("max_price").cast("long"))
                    .otherwise(F.lit(NO_CAP).cast("long")).alias("cap_key"),
                    F.when(cap_active & by_price, F.col("max_price")).alias("price_cap"),
                    (~F.col("sort_order").isin(list(ASCENDING_ORDERS))).alias("descending"),
                    F.col("page").cast("long").alias("page")))


def ranked_lists(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Numbered product lists for every list key used by the requests."""
    groups = keys.select(*GROUP_KEYS).distinct()
    facets = groups.select(*FACET_KEYS).distinct()
    texts = groups.select("text").where(F.col("text") != "").distinct()
    variants = facet_variants(products).join(facets, FACET_KEYS, "left_semi")
    product_texts = (products.select("product_id", F.lit("").alias("text"))
                     .unionByName(text_matches(products, texts)))
    members = (variants.select(*FACET_KEYS, "product_id", "price")
               .join(product_texts, "product_id")
               .join(groups, FACET_KEYS + ["text"])
               .where((F.col("cap_key") == NO_CAP) | (F.col("price") <= F.col("cap_key"))))
    order = [F.when(F.col("by_price"), F.col("price").isNull()),
             F.when(F.col("by_price"), F.col("price")),
             F.col("product_id")]
    return group_row_number(members, GROUP_KEYS, order, out="rank")


def search_catalog(normalized: DataFrame, docs: DataFrame) -> DataFrame:
    """The page of products each request shows: request_id, position, product_id, price."""
    keys = request_keys(normalized)
    ranked = ranked_lists(catalog_products(docs), keys)
    first = (F.col("page").cast("long") - 1) * PAGE_SIZE
    wanted = keys.select("request_id", *GROUP_KEYS, "price_cap", "descending", "page",
                         F.explode(F.sequence(first + 1, first + PAGE_SIZE)).alias("rank"))
    hits = (wanted.join(ranked.select(*GROUP_KEYS, "rank", "product_id", "price"), GROUP_KEYS + ["rank"])
            .where(F.col("price_cap").isNull() | (F.col("price") <= F.col("price_cap"))))
    by_price_desc = Window.partitionBy("request_id").orderBy(F.col("price").desc_nulls_last(), "product_id")
    position = F.when(F.col("descending"), F.row_number().over(by_price_desc)).otherwise(F.col("rank") - first)
    return hits.select("request_id", position.cast("int").alias("position"), "product_id", "price")


def log_searches(normalized: DataFrame, results: DataFrame) -> DataFrame:
    """The search record each request logs, with how many products its page showed."""
    shown = results.groupBy("request_id").agg(F.count(F.lit(1)).alias("shown"))
    return (normalized.join(shown, "request_id", "left")
            .select("request_id", "brand", "category", "gender", "max_price",
                    F.col("date").alias("min_production_date"), F.col("search").alias("search_text"),
                    F.coalesce("shown", F.lit(0)).cast("int").alias("match_product")))


# ---------------------------------------------------------------- one request at a time

def catalog_facets(products: DataFrame, brand: str = ANY, category: str = ANY, gender: str = ANY) -> DataFrame:
    """Exact brand, category and gender filters, each skipped when 'all'."""
    for column, value in (("brand", brand), ("category", category), ("gender", gender)):
        if value != ANY:
            products = products.where(F.col(column) == F.lit(value))
    return products


def catalog_text(products: DataFrame, text: str) -> DataFrame:
    """Case-insensitive substring of name, brand or category; skipped when empty."""
    if not text:
        return products
    needle = F.lit(text.lower())
    return products.where(F.exists(F.array(F.lower("name"), F.lower("brand"), F.lower("category")),
                                   lambda field: F.coalesce(field.contains(needle), F.lit(False))))


def catalog_in_stock(products: DataFrame) -> DataFrame:
    return products.where(F.col("in_stock"))


def catalog_max_price(products: DataFrame, price: str, max_price: int | None) -> DataFrame:
    """Inclusive price ceiling unless the price filter is 'all'; a ceiling without a number shows nothing."""
    if price == ANY:
        return products
    if max_price is None:
        return products.where(F.lit(False))
    return products.where(F.col("price") <= F.lit(max_price))


def catalog_produced_on(products: DataFrame, date: str) -> DataFrame:
    """Products whose production timestamp text equals the requested ISO date; skipped when ''."""
    return products.where(F.col("production") == F.lit(date)) if date else products


def catalog_page(products: DataFrame, sort_order: str, page: int) -> DataFrame:
    """Sort (by price when any order is given, else by id), take page ``page`` of ten, and
    re-sort the page by descending price unless the order is '', 'asc' or 'price low'."""
    if page < 1:
        return products.where(F.lit(False)).select("product_id", "price", F.lit(0).alias("position"))
    if sort_order:
        ordered = products.orderBy(F.col("price").asc_nulls_last(), "product_id")
    else:
        ordered = products.orderBy("product_id")
    shown = ordered.offset((page - 1) * PAGE_SIZE).limit(PAGE_SIZE).select("product_id", "price")
    if sort_order in ASCENDING_ORDERS:
        order = [F.col("price").asc_nulls_last(), "product_id"] if sort_order else ["product_id"]
    else:
        order = [F.col("price").desc_nulls_last(), "product_id"]
    return shown.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def search_one(docs: DataFrame, request: dict) -> DataFrame:
    """The page of one normalized request (a row of :func:`normalize_requests` as a dict)."""
    products = catalog_facets(catalog_products(docs), request["brand"], request["category"], request["gender"])
    products = catalog_text(products, request["search"])
    if request["in_stock"]:
        products = catalog_in_stock(products)
    products = catalog_max_price(products, request["price"], request["max_price"])
    products = catalog_produced_on(products, request["date"])
    return catalog_page(products, request["sort_order"], request["page"])

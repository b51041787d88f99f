"""Single and batch catalog search.

A single search is a filter on the scan. For a batch, comparing every term with every name would
be quadratic. Instead, an equi-join on each term's rarest n-gram generates candidate names, and
only those are checked against the full term.

Matching is case-insensitive and accent-sensitive. An empty term applies no filter: an empty category
term includes uncategorized products, and an empty name term includes categories with no products.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    length,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tillworks.functions.columns import or_zero
from tillworks.functions.patterns import (
    is_literal_term,
    literal_segments,
    char_ngrams,
    term_regex,
)
from tillworks.operators import catalog
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.session import materialize, get_shuffle_partitions
from tillworks.sources.tables import Shop

SEARCH_ROUTE = "/search"
TERM_COLUMNS = ["name_term", "category_term"]

# Each term uses the largest n-gram size that fits. Seven code points are enough to distinguish model codes
# in a very large catalog; a wildcard-only term gets the empty n-gram, which matches every name.
NGRAM_SIZES = [0, 1, 2, 3, 5, 7]
# N-grams up to this size occur in many terms and most names, so their join keys are salted to reduce skew.
SKEWED_NGRAM_SIZE = 1

_NGRAM_KEY = ["field", "fragment"]


def normalize_terms(searches: DataFrame) -> DataFrame:
    """Lowercase both term columns and replace nulls with empty strings."""
    return searches.withColumns(
        {column: coalesce(lower(column), lit("")) for column in TERM_COLUMNS}
    )


def get_logged_searches(access_log: DataFrame) -> DataFrame:
    """Return the search requests in the access log with normalized terms, regardless of their token."""
    return normalize_terms(access_log.where(col("route") == SEARCH_ROUTE))


def match_terms(terms: DataFrame, names: DataFrame) -> DataFrame:
    """Join distinct terms (field, term) to the matching names (field, id, text) in the same field.

    Any additional columns in ``names`` are passed through.
    """
    term_ngrams = materialize(_extract_term_ngrams(terms))
    inverted_index = materialize(_match_names_to_ngrams(term_ngrams, names))

    # An n-gram that occurs in no name ranks as the rarest, so its term gets no candidates.
    rarest_ngrams = (
        skew_join(term_ngrams, inverted_index.groupBy(*_NGRAM_KEY).count(), _NGRAM_KEY)
        .groupBy("field", "term")
        .agg(F.min(struct("count", "fragment"))["fragment"].alias("fragment"))
    )
    num_salts = when(
        length("fragment") <= SKEWED_NGRAM_SIZE,
        get_shuffle_partitions(terms.sparkSession),
    ).otherwise(1)
    salted_index = inverted_index.withColumn("lane", pmod(F.hash("id"), num_salts))
    rarest_ngrams = rarest_ngrams.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )

    # Two substring checks are sufficient for literal terms and reject most other candidates before the regex runs.
    term = col("term")
    segments = literal_segments(col("term"))
    pattern_columns = {
        "head": coalesce(try_element_at(segments, lit(1)), lit("")),
        "tail": coalesce(try_element_at(segments, lit(-1)), lit("")),
        "regex": when(~is_literal_term(term), term_regex(term)),
    }
    match_condition = "contains(text, head) AND contains(text, tail) AND (regex IS NULL OR regexp_like(text, regex))"
    matches = salted_index.join(
        rarest_ngrams.withColumns(pattern_columns), [*_NGRAM_KEY, "lane"]
    ).where(match_condition)
    return matches.select("term", *names.drop("text").columns)


def match_by_name(df: DataFrame, searches: DataFrame | str, field: str) -> DataFrame:
    """Match the names in ``df`` against a single term, or each distinct term in the ``field`` column of ``searches``."""
    if isinstance(searches, str):
        matched_rows = df.where(_build_matcher(df.sparkSession, searches)(col("name")))
        return matched_rows.select(lower(lit(searches)).alias(field), "*")
    terms = normalize_terms(searches).unpivot([], field, "field", "term").distinct()
    matches = match_terms(terms, _select_names(field, df))
    return matches.join(df, "id").select(col("term").alias(field), *df.columns)


def find_unmatched_terms(terms: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows of ``terms`` that match no product. ``name_term`` must be distinct and normalized."""
    matches = match_terms(
        terms.unpivot([], "name_term", "field", "term"),
        _select_names("name_term", products),
    )
    return terms.join(
        matches.select(col("term").alias("name_term")).distinct(),
        "name_term",
        "left_anti",
    )


class SingleSearch:
    """Results of a single search, with the same output schemas as ``CatalogSearch``."""

    def __init__(self, name: str | None, category: str | None, shop: Shop):
        spark = shop.products.sparkSession
        self._shop = shop
        self._name = name or ""
        self._category = category or ""
        self._terms = [
            lower(lit(term)).alias(field)
            for field, term in zip(TERM_COLUMNS, (self._name, self._category))
        ]
        self._is_category = _build_matcher(spark, self._category)
        self._found = shop.products.where(
            _build_matcher(spark, self._name)(col("name"))
        )
        matched_ids = self._found.select(col("id").alias("product_id"))
        self._links = shop.product_categories.join(
            matched_ids, "product_id", "left_semi"
        )
        self.searches = spark.sql("VALUES (1)").select(self._terms)

    @property
    def products(self) -> DataFrame:
        """One row per matching product, with the list of all its categories."""
        matches = catalog.collect_product_categories(
            self._shop.replacing(products=self._found, product_categories=self._links)
        )
        if self._category:
            matches = matches.where(exists("categories", self._is_category))
        return matches.select(*self._terms, "product_id", "name", "price", "categories")

    @property
    def categories(self) -> DataFrame:
        """One row per matching category, with the count of its products that match the name term."""
        product_counts = self._links.groupBy("category_id").agg(
            count_distinct("product_id").alias("product_count")
        )
        matches = catalog.categories(self._shop).where(self._is_category(col("name")))
        with_counts = matches.join(
            product_counts, "category_id", "inner" if self._name else "left"
        )
        return with_counts.select(*self._terms, "name", or_zero("product_count"))


class CatalogSearch:
    """Batch search results for each distinct (name_term, category_term) pair in a DataFrame."""

    def __init__(self, searches: DataFrame, shop: Shop):
        self._shop = shop
        self.searches = materialize(
            normalize_terms(searches).select(*TERM_COLUMNS).distinct()
        )

    @property
    def products(self) -> DataFrame:
        """One row per search and matching product, with the list of all the product's categories."""
        has_category_term = col("category_term") != ""
        search_categories = self.searches.where(has_category_term).join(
            self._category_hits, "category_term"
        )
        in_category = (
            self._stocked.join(search_categories, ["name_term", "category_id"])
            .select(*TERM_COLUMNS, "product_id")
            .distinct()
        )
        matches = union_by_name(
            in_category,
            self._product_hits.join(
                self.searches.where(~has_category_term), "name_term"
            ),
        )
        enriched = skew_join(
            matches,
            catalog.collect_product_categories(self._shop),
            "product_id",
            "inner",
        )
        return enriched.select(
            *TERM_COLUMNS, "product_id", "name", "price", "categories"
        )

    @property
    def categories(self) -> DataFrame:
        """One row per search and matching category, with the count of its products that match the name term."""
        all_categories = catalog.categories(self._shop).select(
            lit("").alias("name_term"), "category_id"
        )
        product_counts = (
            union_by_name(self._stocked, all_categories)
            .groupBy("name_term", "category_id")
            .agg(count("product_id").alias("product_count"))
        )
        return (
            self.searches.join(product_counts, "name_term")
            .join(self._category_hits, ["category_term", "category_id"], "left_semi")
            .join(catalog.categories(self._shop), "category_id")
            .select(*TERM_COLUMNS, "name", "product_count")
        )

    @property
    def misses(self) -> DataFrame:
        """Searches that return no products, with ``cause`` identifying the term responsible.

        Matches are reduced map-side to the distinct categories per term, so the full match set is never materialized.
        """
        product_categories = self._shop.product_categories.groupBy(
            col("product_id").alias("id")
        )
        product_categories = product_categories.agg(
            collect_set("category_id").alias("category_ids")
        )
        names = union_by_name(
            _select_names("name_term", self._shop.products).join(
                product_categories, "id", "left"
            ),
            _select_names("category_term", self._shop.categories).withColumn(
                "category_ids", array("id")
            ),
        )
        matches = match_terms(self._terms, names).select(
            "field", "term", explode_outer("category_ids").alias("id")
        )
        term_categories = materialize(matches.distinct())
        by_name, by_category = (
            _select_field_matches(term_categories, field, "category_id")
            for field in TERM_COLUMNS
        )
        matched = self.searches.join(by_name, "name_term").join(
            by_category, by_category.columns, "left_semi"
        )
        matched_name_terms = by_name.select(
            "name_term", lit(True).alias("known")
        ).distinct()
        unmatched = self.searches.join(
            matched.select(*TERM_COLUMNS).distinct(), TERM_COLUMNS, "left_anti"
        )
        unmatched = skew_join(unmatched, matched_name_terms, "name_term")
        cause = when(col("known").isNull(), "name").when(
            col("category_term") != "", "category"
        )
        return unmatched.select(*TERM_COLUMNS, cause.alias("cause")).dropna(
            subset="cause"
        )

    @property
    def _terms(self) -> DataFrame:
        return self.searches.unpivot([], TERM_COLUMNS, "field", "term").distinct()

    @cached_property
    def _hits(self) -> DataFrame:
        names = union_by_name(
            _select_names("name_term", self._shop.products),
            _select_names("category_term", self._shop.categories),
        )
        return materialize(match_terms(self._terms, names))

    @property
    def _stocked(self) -> DataFrame:
        """The products matching each name term, with one row per category they belong to."""
        links = self._shop.product_categories.select(
            "product_id", "category_id"
        ).distinct()
        return skew_join(self._product_hits, links, "product_id", "inner")

    @property
    def _product_hits(self) -> DataFrame:
        return _select_field_matches(self._hits, "name_term", "product_id")

    @property
    def _category_hits(self) -> DataFrame:
        return _select_field_matches(self._hits, "category_term", "category_id")


def _build_matcher(spark: SparkSession, term: str) -> Callable[[Column], Column]:
    """Build a predicate that matches names against ``term``. The pattern is evaluated once, without a Spark job."""
    normalized_term = lower(lit(term))
    is_literal, regex = (
        spark.sql("VALUES (1)")
        .select(is_literal_term(normalized_term), term_regex(normalized_term))
        .first()
    )
    return lambda name: (
        lower(name).contains(normalized_term)
        if is_literal
        else lower(name).rlike(regex)
    )


def _select_field_matches(matches: DataFrame, field: str, id_alias: str) -> DataFrame:
    return matches.where(col("field") == field).select(
        col("term").alias(field), col("id").alias(id_alias)
    )


def _select_names(field: str, df: DataFrame) -> DataFrame:
    return df.select(lit(field).alias("field"), "id", lower("name").alias("text"))


def _extract_term_ngrams(terms: DataFrame) -> DataFrame:
    """Choose an n-gram size (``width``) for each term and return its distinct n-grams of that size."""
    with_segments = terms.withColumn(
        "runs", array_append(literal_segments(col("term")), "")
    )
    max_segment_length = array_max(transform("runs", lambda segment: length(segment)))
    ngram_size = array_max(
        F.filter(lit(NGRAM_SIZES), lambda size: size <= max_segment_length)
    )
    ngrams = array_distinct(
        flatten(transform("runs", lambda segment: char_ngrams(segment, col("width"))))
    )
    return with_segments.withColumn("width", ngram_size).select(
        "field", "term", "width", explode(ngrams).alias("fragment")
    )


def _match_names_to_ngrams(term_ngrams: DataFrame, names: DataFrame) -> DataFrame:
    """Return each name once for every distinct n-gram in ``term_ngrams`` that it contains."""
    name_ngrams = (
        names.withColumn("widths", term_ngrams.agg(collect_set("width")).scalar())
        .withColumn("width", explode("widths"))
        .where("length(text) >= width")
        .withColumn("start", explode(expr("sequence(1, length(text) - width + 1)")))
        .withColumn("fragment", substr("text", "start", "width"))
        .where("instr(text, fragment) = start")
        .select("fragment", *names.columns)
    )
    return skew_join(
        name_ngrams, term_ngrams.select(*_NGRAM_KEY).distinct(), _NGRAM_KEY, "left_semi"
    )

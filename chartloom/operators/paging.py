"""Replay client-side pagination of search results for all searches at once.

A client requests offset 0 and then each successive multiple of its page size. It stops at a failed
page, after a page without a `next` link, or once it reaches its item limit. Whether a page is
reached therefore depends only on cumulative sums over the preceding pages, so no loop is needed.

To keep shuffles small, response bodies are first pruned to the required fields and each page is
limited to the allowed number of attempts, regardless of how many times it was ingested.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import clamp, coalesce_zero, total
from chartloom.functions.text import concat_ordered
from chartloom.operators.grouping import latest_per_key, top_n_per_key
from chartloom.operators.joins import lookup_join
from chartloom.schemas import SEARCH_TYPES
from chartloom.sources.responses import OK, RATE_LIMITED, UNAUTHORIZED, with_payload

# Search API limits, and the default number of attempts per page for a client that retries.
MAX_PAGE_SIZE = 50
MAX_OFFSET = 1000
DEFAULT_MAX_ATTEMPTS = 4

# Cumulative sums run over segments of this many offsets, so a long search spans several tasks.
_SEGMENT_SIZE = 20_000

# Item schemas: decode only the key fields, or the full item.
ITEM_KEYS_TYPE = "struct<id string, name string>"
FULL_ITEM_TYPE = "variant"


def _decode(responses: DataFrame, item_type: str, kinds: tuple[str, ...]) -> DataFrame:
    """Parse each body into `items` and `facts` (page metadata), both maps keyed by search type."""
    page_schema = "struct<items array<variant>, next string, total bigint>"
    envelope_fields = ", ".join(f"{kind}s {page_schema}" for kind in kinds)
    metadata_template = """if({0}.items IS NULL, NULL, struct(
        size({0}.items) AS item_count,
        {0}.next IS NOT NULL AS has_next,
        coalesce({0}.total, 0) AS total
    ))"""

    def build_map_expr(template: str) -> str:
        pairs = (f"'{kind}', " + template.format(f"payload.{kind}s") for kind in kinds)
        return f"map({', '.join(pairs)})"

    items_expr = build_map_expr(f"try_cast({{0}}.items AS array<{item_type}>)")
    return with_payload(responses, f"struct<{envelope_fields}>").selectExpr(
        "* EXCEPT (body, payload)",
        f"{items_expr} AS items",
        f"{build_map_expr(metadata_template)} AS facts",
    )


def _select_requested_page(decoded: DataFrame) -> DataFrame:
    """Select the page matching `search_type` from each response."""
    page_cols = {name: F.col(name)[F.col("search_type")] for name in ("items", "facts")}
    return decoded.withColumns(page_cols).select("*", "facts.*").drop("facts")


def decode_pages(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner-join responses to their searches and decode the requested page.

    `items`, `item_count`, `has_next` and `total` are null unless the attempt was valid: an OK
    status and a complete body with an array of items under the search type's key.
    """
    decoded = _decode(responses, ITEM_KEYS_TYPE, SEARCH_TYPES)
    return _select_requested_page(lookup_join(decoded, searches, "search_id", "inner"))


def _is_valid_page() -> Column:
    return F.col("item_count").isNotNull()


def _candidate_attempts(
    searches: DataFrame,
    responses: DataFrame,
    attempts: int,
    item_type: str,
    kinds: tuple[str, ...],
) -> DataFrame:
    """Return the attempts a client would make if it reached each page. `stretch` is the segment index."""
    page_key = ("search_id", "page_offset")
    allowed_attempts = top_n_per_key(
        _decode(responses, item_type, kinds), page_key, ["seq"], attempts, "attempt"
    )
    with_page_size = searches.withColumn(
        "page_size", clamp("batch_size", 1, MAX_PAGE_SIZE)
    )
    first_valid_attempt = F.min(F.when(_is_valid_page(), F.col("attempt"))).over(
        Window.partitionBy(*page_key)
    )
    return (
        _select_requested_page(allowed_attempts.join(with_page_size, "search_id"))
        .filter("page_offset >= 0 AND page_offset % page_size = 0")
        .withColumns(
            {
                "first_good": first_valid_attempt,
                "stretch": F.expr(f"page_offset div {_SEGMENT_SIZE}"),
            }
        )
        .filter("first_good IS NULL OR attempt <= first_good")
    )


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce_zero(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _reachable_attempts(
    candidates: DataFrame, prior_links: Column | int = 0, prior_items: Column | int = 0
) -> DataFrame:
    """Return the attempts reachable without an item limit, with `page_no` and `held` (items so far).

    `prior_links` and `prior_items` are the `next` link and item counts of the preceding segments.
    """
    segment_window = Window.partitionBy("search_id", "stretch").orderBy(
        "page_offset", "attempt"
    )
    running_totals = {
        "links": prior_links
        + _sum_preceding(F.col("has_next").cast("int"), segment_window),
        "held": prior_items + _sum_preceding(F.col("item_count"), segment_window),
    }
    # A page is reachable if every preceding page was valid and had a `next` link.
    reachable = candidates.withColumns(running_totals).filter(
        "page_offset = links * page_size"
    )
    return reachable.withColumn("page_no", F.col("links") + 1)


def replay_pagination(
    searches: DataFrame,
    responses: DataFrame,
    attempts: int = DEFAULT_MAX_ATTEMPTS,
    item_type: str = ITEM_KEYS_TYPE,
    kinds: tuple[str, ...] = SEARCH_TYPES,
) -> DataFrame:
    """Return the attempts of a client that follows `next` links until it has `max_items` items.

    The output includes the columns of `decode_pages`. Only pages of the given `kinds` are decoded.
    """
    # Only the rare searches that exceed one segment are decoded twice, to compute prior totals.
    long_searches = (
        responses.filter(F.col("page_offset") >= _SEGMENT_SIZE)
        .select("search_id")
        .distinct()
    )
    long_search_responses = responses.join(long_searches, "search_id", "left_semi")
    cross_segment_window = Window.partitionBy("search_id").orderBy("stretch")
    segment_aggs = {"links": F.count_if("has_next"), "held": F.sum("item_count")}
    prior_totals = (
        _candidate_attempts(
            searches, long_search_responses, attempts, FULL_ITEM_TYPE, kinds
        )
        .groupBy("search_id", "stretch")
        .agg(
            *(
                _sum_preceding(value, cross_segment_window).alias(name)
                for name, value in segment_aggs.items()
            )
        )
    )
    candidates = _candidate_attempts(searches, responses, attempts, item_type, kinds)
    with_prior_totals = candidates.join(prior_totals, ["search_id", "stretch"], "left")
    return _reachable_attempts(
        with_prior_totals, coalesce_zero("links"), coalesce_zero("held")
    ).filter("held < max_items")


def explode_page_items(attempts: DataFrame) -> DataFrame:
    """Explode replayed attempts into one row per `item`, with its zero-based `position` in the search.

    Pages are not truncated, so a search can return more than `max_items` items.
    """
    items = attempts.select("*", F.posexplode("items").alias("index", "item")).drop(
        "items"
    )
    return items.withColumn("position", (F.col("held") + F.col("index")).cast("int"))


def collect_items_by_offset(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the items fetched by offset pagination without retries, truncated to `max_items`."""
    within_limit = responses.filter(F.col("page_offset") < MAX_OFFSET)
    return (
        _reachable_attempts(
            _candidate_attempts(searches, within_limit, 1, ITEM_KEYS_TYPE, SEARCH_TYPES)
        )
        .select(
            "*", F.posexplode(F.slice("items", 1, "page_size")).alias("index", "item")
        )
        .withColumn("position", F.col("page_offset") + F.col("index"))
        .filter(F.col("position") < F.col("max_items"))
    )


def _last_total() -> Column:
    return coalesce_zero(F.max_by("total", F.when(_is_valid_page(), F.col("page_no"))))


def summarize_search_runs(searches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Summarize timing, pages, retries, errors and totals per search, including those never run."""
    is_unexpected_status = ~F.col("status").isin(OK, UNAUTHORIZED, RATE_LIMITED)
    error_message = F.when(
        is_unexpected_status, F.format_string("%d:HTTP %d", "page_no", "status")
    )
    run_stats = attempts.groupBy("search_id").agg(
        *alias_columns(
            start_time=F.min("received_at"),
            end_time=F.max("received_at"),
            batches=F.count_if(_is_valid_page()),
            retries=F.count_if(F.col("status") == RATE_LIMITED),
            errors=concat_ordered(error_message, ";", "page_no", "seq"),
            total_collected=total("item_count"),
            total_available=_last_total(),
        )
    )
    search_metadata = searches.select(
        "search_id", "query_text", "search_type", "market"
    )
    return (
        search_metadata.join(run_stats, "search_id", "left")
        .fillna(0)
        .fillna("", "errors")
    )


def page_progress(attempts: DataFrame) -> DataFrame:
    """Return each search's cumulative progress after every valid page."""
    cumulative_items = F.col("held") + F.col("item_count")
    target = F.least("max_items", "total")
    return attempts.filter(_is_valid_page()).select(
        "search_id",
        *alias_columns(
            batch_no=F.col("page_no").cast("int"),
            items_so_far=cumulative_items,
            target=target,
            percent=F.when(
                target > 0, F.try_divide(cumulative_items, target) * 100
            ).otherwise(100.0),
            pages_of_50=F.ceil(cumulative_items / MAX_PAGE_SIZE),
        ),
    )


def totals_by_type(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count collected and available items for the latest search per collection, query and type."""
    query_key = ("collection_id", "query_text", "search_type")
    latest_searches = latest_per_key(
        searches.select(*query_key, "search_id"), query_key, "search_id"
    )
    totals = (
        replay_pagination(searches, responses, attempts=1)
        .groupBy("search_id")
        .agg(
            *alias_columns(collected=total("item_count"), total_available=_last_total())
        )
    )
    with_totals = latest_searches.join(totals, "search_id", "left").fillna(0)
    return with_totals.select(*query_key, "search_id", "collected", "total_available")

"""Why a landed response cannot be used.

Each landed table has its own rules; the first reason that applies wins.
The checks only look at the envelope and the shape of the body, never at
individual items: the body is parsed once into a VARIANT and navigated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_PAGES = ("repo_search_pages", "question_pages", "answer_pages")
COMMIT_TABLE = "commit_activity_responses"
SEARCH_TABLE = "repo_search_pages"

REJECT_COLUMNS = ["source_table", "response_id", "request_key", "status", "reason"]


def parse_body(body: Column) -> Column:
    """The body parsed once into a VARIANT; NULL when it is not JSON."""
    return F.try_parse_json(body)


def rejection_reason(source_table: str, status: Column, body: Column, parsed: Column | None = None) -> Column:
    """The first reason that makes a response of ``source_table`` unusable; NULL when usable.

    ``parsed`` is ``parse_body(body)``, computed once per row by the caller;
    every shape check below navigates that value instead of parsing the text
    again.
    """
    if parsed is None:
        parsed = parse_body(body)
    top = F.try_variant_get(parsed, "$", "map<string,variant>")
    keys = F.map_keys(top)
    is_object = top.isNotNull()
    api_error = is_object & (F.array_contains(keys, "message") | F.array_contains(keys, "error_id"))
    branches = [
        (status.isNull(), "no_response"),
        (body.isNull(), "empty_body"),
    ]
    if source_table == COMMIT_TABLE:
        branches.append((status == 202, "pending"))
    branches += [
        (parsed.isNull(), "malformed"),
        (api_error, "api_error"),
    ]
    if source_table in ITEM_PAGES:
        items = F.try_variant_get(parsed, "$.items", "array<variant>")
        branches.append((~(is_object & items.isNotNull()), "no_items"))
    if source_table == COMMIT_TABLE:
        is_array = F.try_variant_get(parsed, "$", "array<variant>").isNotNull()
        empty_object = is_object & (F.size(keys) == 0)
        branches.append((~(is_array | empty_object), "not_a_series"))
    if source_table == SEARCH_TABLE:
        branches.append((status != 200, "bad_status"))
    out = None
    for cond, reason in branches:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def rejected(landing: DataFrame, source_table: str) -> DataFrame:
    """Rejected responses of one landed table (already one row per response)."""
    parsed = landing.withColumn("_parsed", parse_body(F.col("body")))
    reason = rejection_reason(source_table, F.col("status"), F.col("body"), F.col("_parsed"))
    return parsed.select(
        F.lit(source_table).alias("source_table"), "response_id", "request_key", "status",
        reason.alias("reason")).where(F.col("reason").isNotNull())

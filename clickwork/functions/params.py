"""Reading the event parameter bag.

``event_params`` is an array of ``(key, value{string_value, int_value, float_value,
double_value})``. It is kept as an array rather than a map: a key may repeat in one
bag, which a map cannot hold. The first entry with a key wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING, INT, FLOAT, DOUBLE = "string_value", "int_value", "float_value", "double_value"


def first_entry(params: Column | str, key: str) -> Column:
    """The first entry of the bag whose key equals ``key``; NULL if none.

    ``get`` (not ``[0]``) returns NULL on an empty match instead of failing, and a
    NULL or empty bag also gives NULL.
    """
    bag = F.col(params) if isinstance(params, str) else params
    return F.get(F.filter(bag, lambda p: p["key"] == F.lit(key)), 0)


def param(key: str, slot: str = STRING, params: Column | str = "event_params") -> Column:
    """One value slot of the first entry keyed ``key``; NULL when absent."""
    return first_entry(params, key)["value"][slot]


# The promoted parameters of the flat event table: (key, slot, column name).
# Kept as the export names them, including the misspelt ``virtual_currenty_name``;
# parameters of a transaction get the ``transaction_`` prefix.
FLAT_PARAMS: list[tuple[str, str, str]] = [
    ("ga_session_id", INT, "ga_session_id"),
    ("ga_session_number", INT, "ga_session_number"),
    ("page_location", STRING, "page_location"),
    ("page_title", STRING, "page_title"),
    ("page_referrer", STRING, "page_referrer"),
    ("engagement_time_msec", INT, "engagement_time_msec"),
    ("session_engaged", STRING, "session_engaged"),
    ("percent_scrolled", INT, "percent_scrolled"),
    ("link_classes", STRING, "link_classes"),
    ("link_domain", STRING, "link_domain"),
    ("link_id", STRING, "link_id"),
    ("link_url", STRING, "link_url"),
    ("outbound", STRING, "outbound"),
    ("file_extension", STRING, "file_extension"),
    ("file_name", STRING, "file_name"),
    ("link_text", STRING, "link_text"),
    ("form_id", STRING, "form_id"),
    ("form_name", STRING, "form_name"),
    ("form_destination", STRING, "form_destination"),
    ("form_submit_text", STRING, "form_submit_text"),
    ("video_title", STRING, "video_title"),
    ("video_current_time", INT, "video_current_time"),
    ("video_duration", INT, "video_duration"),
    ("video_percent", INT, "video_percent"),
    ("video_provider", STRING, "video_provider"),
    ("video_url", STRING, "video_url"),
    ("visible", STRING, "visible"),
    ("level_name", STRING, "level_name"),
    ("success", STRING, "success"),
    ("level", INT, "level"),
    ("character", STRING, "character"),
    ("score", INT, "score"),
    ("achievement_id", STRING, "achievement_id"),
    ("group_id", STRING, "group_id"),
    ("method", STRING, "method"),
    ("search_term", STRING, "search_term"),
    ("content_type", STRING, "content_type"),
    ("content_id", STRING, "content_id"),
    ("currency", STRING, "transaction_currency"),
    ("transaction_id", STRING, "transaction_id"),
    ("value", DOUBLE, "transaction_value"),
    ("coupon", STRING, "transaction_coupon"),
    ("payment_type", STRING, "transaction_payment_type"),
    ("shipping_tier", STRING, "transaction_shipping_tier"),
    ("virtual_currenty_name", STRING, "transaction_virtual_currenty_name"),
    ("shipping", DOUBLE, "transaction_shipping"),
    ("tax", DOUBLE, "transaction_tax"),
    ("item_list_id", STRING, "transaction_item_list_id"),
    ("item_list_name", STRING, "transaction_item_list_name"),
    ("creative_name", STRING, "transaction_creative_name"),
    ("creative_slot", STRING, "transaction_creative_slot"),
    ("promotion_id", STRING, "transaction_promotion_id"),
    ("promotion_name", STRING, "transaction_promotion_name"),
    ("demandbase_audience", STRING, "demandbase_audience"),
    ("demandbase_city", STRING, "demandbase_city"),
    ("demandbase_company_sid", STRING, "demandbase_company_sid"),
    ("demandbase_company_name", STRING, "demandbase_company_name"),
    ("demandbase_employee_range", STRING, "demandbase_employee_range"),
    ("demandbase_industry", STRING, "demandbase_industry"),
    ("demandbase_marketing_alias", STRING, "demandbase_marketing_alias"),
    ("demandbase_revenue_range", STRING, "demandbase_revenue_range"),
    ("demandbase_state", STRING, "demandbase_state"),
    ("demandbase_sub_industry", STRING, "demandbase_sub_industry"),
    ("demandbase_web_site", STRING, "demandbase_web_site"),
    ("demandbase_country_name", STRING, "demandbase_country_name"),
]

# The parameters that the event, session and user layers read. Flattening only
# these keeps the projection narrow (fewer array scans per row).
CORE_PARAMS = [p for p in FLAT_PARAMS if p[2] in {
    "ga_session_id", "ga_session_number", "page_location", "page_title",
    "engagement_time_msec", "percent_scrolled", "transaction_id", "transaction_value",
    "demandbase_audience", "demandbase_city", "demandbase_company_sid",
    "demandbase_company_name", "demandbase_employee_range", "demandbase_industry",
    "demandbase_marketing_alias", "demandbase_revenue_range", "demandbase_state",
    "demandbase_sub_industry", "demandbase_web_site", "demandbase_country_name",
}]


def param_map(params: Column | str = "event_params") -> Column:
    """The bag as a map from key to value, the first entry of a repeated key winning.

    Entries are kept only where their key first occurs (``array_position`` finds
    the first index), NULL keys are dropped, and the rest becomes a map. Reading
    many parameters then costs two array passes per row plus one code-generated
    map lookup per parameter, instead of one interpreted filter per parameter.
    """
    bag = F.col(params) if isinstance(params, str) else params
    keys = F.transform(bag, lambda p: p["key"])
    firsts = F.filter(bag, lambda p, i: p["key"].isNotNull()
                      & (F.array_position(keys, p["key"]) == i + 1))
    return F.map_from_entries(firsts)


def param_columns(spec: list[tuple[str, str, str]], bag_map: Column) -> list[Column]:
    """One Column per (key, slot, alias) of ``spec``, read from :func:`param_map`."""
    return [bag_map[F.lit(key)][slot].alias(alias) for key, slot, alias in spec]

"""Game taxonomy, parameter pivot specification and key property list.

These are data, not code: another game can pass its own versions to the
functions that take them.  The defaults describe the level-based puzzle game
whose events the pipeline was written for.
"""

from __future__ import annotations

from dataclasses import dataclass

# Level events of progressive play, each paired with its gameplay action.
LEVEL_ACTIONS = {
    "level_start": "Start",
    "level_end": "End",
    "level_complete": "Complete",
    "level_fail": "Fail",
    "level_retry": "Retry",
    "level_reset": "Reset",
}
PROGRESSIVE_LEVEL_EVENTS = list(LEVEL_ACTIONS)
QUICKPLAY_SUFFIX = "_quickplay"
QUICKPLAY_LEVEL_EVENTS = [name + QUICKPLAY_SUFFIX for name in PROGRESSIVE_LEVEL_EVENTS]
# Progressive level events plus the level-up event: the names whose 'level'
# parameter identifies progressive content.
PROGRESSIVE_CONTENT_EVENTS = PROGRESSIVE_LEVEL_EVENTS + ["level_up"]
LEVEL_EVENTS = PROGRESSIVE_CONTENT_EVENTS + QUICKPLAY_LEVEL_EVENTS

# LIKE pattern for quickplay names.  The underscore is a one-character
# wildcard on purpose: 'xquickplay' matches, 'quickplay' does not.
QUICKPLAY_LIKE = "%_quickplay"

# Event group of each known event name; any other non-NULL name is 'Other'.
EVENT_GROUPS = {
    "Gameplay": LEVEL_EVENTS
    + ["completed_5_levels", "post_score", "use_extra_steps", "no_more_extra_steps"],
    "Engagement": [
        "first_open", "session_start", "user_engagement", "screen_view",
        "app_background", "app_foreground",
    ],
    "Notification": [
        "notification_receive", "notification_open", "notification_dismiss",
        "notification_foreground",
    ],
    "Acquisition": ["dynamic_link_first_open", "dynamic_link_app_open"],
    "Monetisation": ["in_app_purchase", "spend_virtual_currency", "ad_reward"],
    "Technical": [
        "app_exception", "error", "app_update", "os_update", "app_remove", "app_clear_data",
    ],
}
OTHER_GROUP = "Other"
KNOWN_EVENTS = [name for names in EVENT_GROUPS.values() for name in names]

# Game modes after the quickplay pattern: progressive names, then names that
# apply across modes; anything else is 'Not applicable'.
PROGRESSIVE_MODE_EVENTS = PROGRESSIVE_CONTENT_EVENTS + ["completed_5_levels"]
CROSS_MODE_EVENTS = [
    "post_score", "use_extra_steps", "no_more_extra_steps", "spend_virtual_currency",
    "ad_reward",
]
NOT_APPLICABLE = "Not applicable"

# Gameplay action of the non-level gameplay names, in taxonomy order.
OTHER_ACTIONS = {
    "level_up": "Level up",
    "completed_5_levels": "Milestone",
    "post_score": "Post score",
    "use_extra_steps": "Use extra steps",
    "no_more_extra_steps": "No extra steps",
    "spend_virtual_currency": "Spend virtual currency",
    "ad_reward": "Receive ad reward",
}

# Gameplay outcome of each name that has one.
OUTCOMES = {
    "Success": ["level_complete", "level_complete_quickplay", "level_up", "completed_5_levels"],
    "Failure": ["level_fail", "level_fail_quickplay", "no_more_extra_steps"],
    "Retry": ["level_retry", "level_retry_quickplay"],
    "Reset": ["level_reset", "level_reset_quickplay"],
}
COMPLETION_EVENTS = ["level_complete", "level_complete_quickplay"]
FAILURE_EVENTS = ["level_fail", "level_fail_quickplay"]

# Quickplay board codes with their display names and sort order; any other
# code is named 'Board <code>' and sorts after them.
BOARD_NAMES = {"S": ("Small Board", 1), "M": ("Medium Board", 2), "L": ("Large Board", 3)}
OTHER_BOARD_ORDER = 99


@dataclass(frozen=True)
class PivotField:
    """One parameter key turned into a typed fact column."""

    key: str
    column: str
    conversion: str  # text | int | bigint | double | decimal | trim_upper | upper | lower


# The sixteen parameters carried onto the event fact, in output order.  Every
# conversion reads the parameter's text rendering; a failed conversion is NULL.
PIVOT_SPEC = [
    PivotField("level", "level_number", "int"),
    PivotField("level_name", "level_name", "text"),
    PivotField("board", "board_code", "trim_upper"),
    PivotField("score", "score", "bigint"),
    PivotField("time", "gameplay_time", "double"),
    PivotField("engagement_time_msec", "engagement_time_msec", "bigint"),
    PivotField("value", "event_value", "double"),
    PivotField("item_name", "item_name", "text"),
    PivotField("virtual_currency_name", "virtual_currency_name", "text"),
    PivotField("type", "reward_type", "text"),
    PivotField("ad_unit_code", "ad_unit_code", "text"),
    PivotField("currency", "purchase_currency", "upper"),
    PivotField("price", "purchase_price_raw", "decimal"),
    PivotField("product_id", "product_id", "text"),
    PivotField("quantity", "purchase_quantity", "int"),
    PivotField("validated", "is_purchase_validated", "validated"),
]

# Text flags read as a purchase validation (after lower-casing, untrimmed).
VALIDATED_TRUE = ["1", "true", "t", "yes"]
VALIDATED_FALSE = ["0", "false", "f", "no"]

# User properties whose coverage is reported by the data-quality checks.
KEY_USER_PROPERTIES = [
    "plays_progressive", "plays_quickplay", "ad_frequency", "initial_extra_steps",
    "num_levels_available",
]

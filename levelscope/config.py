"""Defaults of the reports: families, rule tables, thresholds and bucket edges.

All of them can be overridden by passing another value to the plan functions.
"""

from __future__ import annotations

import datetime as dt

# Game families whose apps the gameplay report covers (compared upper-cased).
GAMEPLAY_FAMILIES: tuple[str, ...] = ("GAME 1", "GAME 2", "GAME 3", "GAME 4", "GAME 5")

# Game families the day-7 churn report covers (compared upper-cased).
CHURN_FAMILIES: tuple[str, ...] = ("GAME 1", "GAME 2", "GAME 3", "GAME 4")

# Length of the churn look-back: the window spans D-21 .. D, 22 dates.
CHURN_LOOKBACK_DAYS = 21

# A player-day is churned when the gap to the next active date exceeds this.
CHURN_THRESHOLD_DAYS = 7

# Family of the balance report and family whose blacklist applies to it.
BALANCE_FAMILY = "GAME 1"
BLACKLIST_FAMILY = "MAHJONG"

# Days of account snapshots the balance report looks back from "today".
BALANCE_LOOKBACK_DAYS = 90

# Rounded lifetime revenue at or above which an account is a VIP.
VIP_THRESHOLD = 500

# Attempt numbers at or above this are outliers and count as no win.
ATTEMPT_CAP = 200

# Item code excluded from item usage: the coin currency.
CURRENCY_CODES: tuple[str, ...] = ("COINS",)

# Level orders of the main content are 1..MAIN_CONTENT_MAX; event rooms lie above.
MAIN_CONTENT_MAX = 100000

# Item group rules, tested in this order on the trimmed, upper-cased catalog row.
# Declared group: apps whose "plus moves" items count as extra moves.
EXTRA_MOVES_APPS: tuple[int, ...] = (1111, 2222, 3333, 4444)
EXTRA_MOVES_DECLARED_PATTERN = "%PLUS%MOVE%"
EXTRA_MOVES_DECLARED_LABEL = "EXTRA MOVES"
# No declared group: (label, LIKE patterns) in order; the last label is the fallback.
INFERRED_GROUP_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("EXTRA_MOVE", ("%EXTRA%MOVE%", "%KEEP%PLAY%", "%EXTRA%BU%", "%MOVES%")),
    ("LIVE", ("%LIFE%", "%LIVES%")),
    ("OTHERS", ("%HEART%",)),
)
INFERRED_NULL_CODE_LABEL = "OTHERS"
INFERRED_FALLBACK_LABEL = "POWER_UP"

# Buy and use actions whose lines say which items a player consumed (upper-cased).
CONSUMING_ACTIONS: tuple[str, ...] = ("BUYWITHGAMECURRENCY", "USE")

# Telemetry keys holding the items-cleared measure, per upper-cased family,
# and whether the value is a text list of integers to be summed.
ITEMS_CLEARED_KEYS: tuple[tuple[str, str, bool], ...] = (
    ("GAME 1", "explosiveness", False),
    ("GAME 2", "exploded", True),
    ("GAME 3", "items_cleared_per_move", True),
    ("GAME 4", "pieces_cleared", False),
)

# Upper edges (inclusive) of the progression bands; above the last is "Levels <last>+".
LEVEL_BAND_EDGES: tuple[int, ...] = (60, 120, 180, 500, 1000, 2000, 3000, 4000, 5000)


def yesterday(today: dt.date | None = None) -> dt.date:
    """The default processing date: the day before ``today``."""
    return (today or dt.date.today()) - dt.timedelta(days=1)

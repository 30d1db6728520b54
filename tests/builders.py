"""Small made-up telemetry rows for hand-worked tests.

All ids, dates and values here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from levelscope.sources.schemas import GAME_ACTIVITY, LEVELS, ROUNDS


def round_row(account: int, day: dt.date, hour: int = 12, minute: int = 0, *, app: int = 1111,
              family: str = "Game 1", session: str | None = "s1", result: str = "win", level: str = "LEVEL 1",
              location: str | None = "world 1", order: int | None = 1, moves_left: int | None = 3,
              minutes: int = 2, round_uuid: str | None = None, version: str = "1.47.2") -> dict:
    start = dt.datetime.combine(day, dt.time(hour, minute))
    return {
        "application_cd": app, "application_family_name": family, "market_cd": "ios",
        "application_version_val": version, "round_start_dt": day, "round_start_dttm": start,
        "round_end_dttm": start + dt.timedelta(minutes=minutes), "account_id": account, "payer_ind": 0,
        "round_uuid": round_uuid or str(uuid.uuid4()), "session_uuid": session,
        "room_stc": {"location": location, "name": level, "order": order}, "round_result_cd": result,
        "attempt_num": 1, "round_moves_stc": {"remaining": moves_left, "used": 10},
        "round_end_map": {"fps": "60"}, "round_seconds_qty": minutes * 60000,
        "received_dttm": start + dt.timedelta(minutes=minutes + 1),
    }


def rounds_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in ROUNDS.fields) for r in rows], ROUNDS)


def levels_df(spark, rows=((1111, "Level 1", "World 1", 1),)):
    return spark.createDataFrame(list(rows), LEVELS)


def session_row(account: int, day: dt.date, session: str, start: dt.datetime, end: dt.datetime | None, *,
                app: int = 1111, family: str = "Game 1", actions=None) -> tuple:
    return (app, account, day, day, family, session, start, end, actions, end or start)


def sessions_df(spark, rows):
    return spark.createDataFrame(list(rows), GAME_ACTIVITY)


def use_action(at: dt.datetime, item: str = "BOMB", action: str = "Use") -> dict:
    return {"action": action, "dateTime": at,
            "actions": [{"resourceId": item, "credits": 0, "debits": 1, "group": {"usage": None}}]}

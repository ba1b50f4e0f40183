"""What a log of edit requests leaves behind, worked out request by request.

The rules are kept as tables of field names per entity. All three kinds of rows
are added by one function, and all edits of a group's lists are one rule: who
loses the id, and whether the target gains it.
"""

from __future__ import annotations

import json

NEEDED = {"member": ("name", "email"), "signal": ("symbol", "name", "ticker"), "group": ("name",)}
UNIQUE = {"member": "email", "signal": "symbol", "group": "name"}
OPTIONAL = {"member": {"tags": []},
            "signal": {"enabled": True, "threshold_vol": 2.0, "threshold_spread": 3.0, "color": "#F97316"},
            "group": {"color": "#ff6207"}}
PATCHED = {"signal": tuple(OPTIONAL["signal"]), "group": ("name", "color", "signal_ids", "member_ids")}


def fields_of(body: str | None) -> dict:
    """The non-null members of a request body; a body that is no JSON object has none."""
    try:
        found = json.loads(body or "null")
    except ValueError:
        found = None
    return {k: v for k, v in found.items() if v is not None} if isinstance(found, dict) else {}


def added(entity: str, given: dict, present: dict) -> tuple[str, dict | None]:
    """The status of an add request and the row that it makes."""
    needed = {name: given.get(name) for name in NEEDED[entity]}
    if {type(value) for value in needed.values()} != {str}:
        return "invalid", None
    unique = UNIQUE[entity]
    if needed[unique].upper() in {row[unique].upper() for row in present.values()}:
        return "duplicate", None
    if entity == "signal":
        needed["symbol"] = needed["symbol"].upper()
    row = {name: given.get(name, usual) for name, usual in OPTIONAL[entity].items()} | needed
    return "ok", row | ({"signal_ids": [], "member_ids": []} if entity == "group" else {})


def relink(groups: dict, action: str, target: str, related: str) -> None:
    """One edit of the groups' lists of signals or members."""
    column = "signal_ids" if action.endswith("signal") else "member_ids"
    losers = {"move_member": list(groups), "add_signal": []}.get(action, [target])
    for group in losers:
        groups[group][column] = [x for x in groups[group][column] if x != related]
    if action in ("move_member", "add_signal") and related not in groups[target][column]:
        groups[target][column] = [*groups[target][column], related]


def run(requests, members, signals, groups, only=None):
    """Statuses by request id, and the rows of the three tables, after ``requests`` (of the kinds in ``only``)."""
    lists = [{**g, "signal_ids": g["signal_ids"] or [], "member_ids": g["member_ids"] or []} for g in groups]
    tables = {name: {row["id"]: dict(row) for row in rows}
              for name, rows in (("member", members), ("signal", signals), ("group", lists))}
    assert [len(t) for t in tables.values()] == [len(members), len(signals), len(groups)], "ids repeat"
    first = {}
    for request in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        first.setdefault(request["request_id"], request)
    status = {}
    for number, request in first.items():
        entity, action, target = request["entity"], request["action"], request["target_id"]
        if only is not None and (entity, action) not in only:
            continue
        rows, given = tables[entity], fields_of(request["body"])
        if action == "add":
            status[number], row = added(entity, given, rows)
            if row:
                rows[f"new-{number}"] = {"id": f"new-{number}", **row}
            continue
        status[number] = "ok" if target in rows else "not_found"
        if target not in rows:
            continue
        if action == "delete":
            del rows[target]
        elif action == "patch":
            rows[target].update({name: given[name] for name in PATCHED[entity] if name in given})
        else:
            relink(rows, action, target, request["related_id"])
    return status, *(list(t.values()) for t in tables.values())

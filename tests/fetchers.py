"""Fetch functions standing in for the market API in tests; their replies are made up."""

import json
import os
import tempfile
import uuid

import pandas as pd


def order_page(scope: str, page: int) -> tuple[int, str]:
    """Two orders per page; page 3 of scope 'bad' answers with a server error."""
    if scope == "bad" and page == 3:
        return 502, '{"error": "bad gateway"}'
    base = int(scope) * 1000 if scope.isdigit() else 0
    return 200, json.dumps([{"order_id": base + page * 10 + i, "price": 1.5 * i} for i in range(2)])


def location_replies(keys: pd.DataFrame) -> pd.DataFrame:
    """Stations answer with a name, structures above 10^12 are denied, id 0 is unknown."""
    status, body = [], []
    for loc in keys["location_id"]:
        if loc == 0:
            status.append(404)
            body.append('{"error": "not found"}')
        elif loc >= 10**12:
            status.append(403)
            body.append('{"error": "forbidden"}')
        else:
            status.append(200)
            body.append(json.dumps({"name": f"Station {loc}", "system_id": loc // 10}))
    return pd.DataFrame({"status": status, "body": body})


# Names the folder of recorded pages; a file, since tasks run in processes with another environment.
POINTER = os.path.join(tempfile.gettempdir(), f"recorded-pages-{os.getuid()}")


def recorded_folder() -> str:
    with open(POINTER) as file:
        return file.read()


def recorded_page(scope: str, page: int) -> tuple[int, str]:
    """A recorded page; every call leaves a file in the folder ``calls``."""
    folder = recorded_folder()
    with open(os.path.join(folder, "calls", f"{scope}-{page}-{uuid.uuid4().hex}"), "w"):
        pass
    with open(os.path.join(folder, f"{scope}-{page}.json")) as file:
        return 200, file.read()


def recorded_counts() -> dict[str, int]:
    """How many pages of each scope are recorded."""
    names = [name.removesuffix(".json").split("-") for name in os.listdir(recorded_folder()) if name.endswith(".json")]
    return {scope: max(int(page) for other, page in names if other == scope) for scope, _ in names}

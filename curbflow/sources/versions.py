"""A store's commit log: one numbered JSON file per committed version."""

import json

from curbflow.sources.folders import Folder

_ROOT = "_versions"
_SUFFIX = ".json"


def version_path(version: int) -> str:
    """Return a version's file path. Paths sort by version, with at most 1,000 entries per folder."""
    return f"{_ROOT}/{version:015,d}".replace(",", "/") + _SUFFIX


def _find_latest_file(folder: Folder, parent: str = _ROOT) -> str | None:
    for name in reversed(folder.names(parent)):
        if name.endswith(_SUFFIX):
            return f"{parent}/{name}"
        if name.isdigit() and (
            latest_path := _find_latest_file(folder, f"{parent}/{name}")
        ):
            return latest_path
    return None


def read_latest_version(folder: Folder) -> dict | None:
    """Read the latest state, if any, using four small folder listings regardless of log size."""
    path = _find_latest_file(folder)
    return json.loads(folder.read_text(path)) if path else None


def commit_version(folder: Folder, state: dict) -> str:
    """Commit a state under its ``version``, failing if that or a later version already exists."""
    path = version_path(state["version"])
    if (_find_latest_file(folder) or "") >= path:
        raise FileExistsError(f"{folder.path} was changed by another writer")
    folder.create_text(path, json.dumps(state))
    return path

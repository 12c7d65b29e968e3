"""API key lookup from mounted secrets. Any callable that maps an org ID to its key can be used instead."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

# Accepted field names for the API key in a JSON secret.
_API_KEY_FIELDS = ("api_key", "API_KEY")


@dataclass(frozen=True)
class FileKeyProvider:
    """Reads API keys from files on the executors. `path` may contain an `{org_id}` placeholder."""

    path: str

    def __call__(self, org_id: int) -> str | None:
        secret_path = Path(self.path.format(org_id=org_id))
        return (
            parse_api_key(secret_path.read_text(encoding="utf-8"))
            if secret_path.is_file()
            else None
        )


def parse_api_key(secret: str) -> str | None:
    """Extract the API key from a plain-text or JSON secret, stripping whitespace, quotes and a trailing colon."""
    if secret.lstrip().startswith("{"):
        try:
            fields = json.loads(secret)
        except ValueError:
            return None
        secret = next(
            (str(fields[name]) for name in _API_KEY_FIELDS if fields.get(name)), ""
        )
    return secret.strip(" \t\r\n\"'").removesuffix(":") or None

"""A made-up paged API for tests: pages, failures and rate limits are given up front; no network."""

from __future__ import annotations

import datetime as dt
import json


class FakeTransport:
    """Serves ``pages`` (page number -> list of records) with scripted failures; sleeping is instant."""

    def __init__(self, pages: dict, failures: dict | None = None, envelope: str = "items",
                 retry_after: str | None = "7"):
        self.retry_after = retry_after
        self.pages = {int(k): v for k, v in pages.items()}
        self.failures = {int(k): list(v) for k, v in (failures or {}).items()}
        self.envelope = envelope
        self.clock = dt.datetime(2024, 1, 10, 2, 0)
        self.slept = []

    def get(self, url, params, timeout):
        page = int(params["page"])
        self.clock += dt.timedelta(milliseconds=10)
        scripted = self.failures.get(page)
        if scripted:
            status = scripted.pop(0)
            headers = {"Retry-After": self.retry_after} if status == 429 and self.retry_after else {}
            return status, headers, '{"message":"scripted failure"}'
        since = params.get("since", "")
        records = [r for r in self.pages.get(page, []) if r.get("updated_at", since) >= since]
        body = records if self.envelope == "array" else {self.envelope: records}
        return 200, {}, json.dumps(body)

    def sleep(self, seconds):
        self.slept.append(seconds)
        self.clock += dt.timedelta(seconds=seconds)

    def now(self):
        return self.clock

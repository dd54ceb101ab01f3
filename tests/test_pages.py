"""Landed page scans: envelopes, retries and stop rules on made-up responses, and a brute-force scan."""

from __future__ import annotations

import datetime as dt
import json

SCHEMA = ("response_id bigint, run_id bigint, endpoint string, page int, per_page int, attempt int, "
          "status int, retry_after string, received_at timestamp, body string")
T0 = dt.datetime(2024, 1, 5, 2, 0)


def _landed(spark, responses):
    # Made-up API responses: (run, endpoint, page, attempt, status, body).
    rows = [(i + 1, run, ep, page, 100, att, st, None, T0 + dt.timedelta(seconds=i), body)
            for i, (run, ep, page, att, st, body) in enumerate(responses)]
    return spark.createDataFrame(rows, SCHEMA)


def _page(n, start=0):
    return json.dumps([{"id": start + i} for i in range(n)])


def _brute_force_scan(rows):
    """The paging client's decisions, replayed in plain Python."""
    by_page = {}
    for r in rows:
        by_page.setdefault((r.run_id, r.page), []).append(r)
    def records(body):
        doc = json.loads(body)
        if isinstance(doc, list):
            return doc
        if isinstance(doc, dict):
            if "items" in doc:
                return doc["items"] if isinstance(doc["items"], list) else []
            return doc["data"] if isinstance(doc.get("data"), list) else []
        return []
    def parses(body):
        try:
            json.loads(body)
            return True
        except (TypeError, ValueError):
            return False
    out, endpoints = {}, {r.run_id: r.endpoint for r in rows}
    for run in sorted(endpoints):
        page, got, failed = 1, [], False
        while True:
            if "search" in endpoints[run] and page > 10:
                break
            responses = sorted(by_page.get((run, page), []), key=lambda r: (r.attempt, r.received_at))
            if not responses:
                break
            good = [r for r in responses if 200 <= r.status <= 299 and 1 <= r.attempt <= 3 and parses(r.body)]
            if not good:
                failed = True
                break
            recs = records(good[0].body)
            if not recs:
                break
            got += [(run, page, i) for i in range(len(recs))]
            page += 1
        out[run] = [] if failed else got
    return sorted(k for v in out.values() for k in v)


def test_scanned_records_validate_like_the_python_rules(spark, sf_dir, odd_dir):
    from repolith.model import REPO_COLUMNS
    from repolith.plans import pages
    from tests import record_rules

    for folder in (sf_dir, odd_dir):
        expected_valid, expected_rejects = {}, {}
        for r in pages.paged_api_scan(spark, folder).collect():
            row, errors = record_rules.check(r.record)
            key = (r.run_id, r.page, r.pos)
            if errors:
                expected_rejects[key] = (record_rules.reject_id(r.record), errors)
            else:
                expected_valid[key] = tuple(row[c] for c in REPO_COLUMNS)
        valid = {(r.run_id, r.page, r.pos): tuple(r[c] for c in REPO_COLUMNS)
                 for r in pages.pages_to_valid_records(spark, folder).collect()}
        rejects = {(r.run_id, r.page, r.pos): (r.id, list(r.errors)) for r in pages.pages_rejects(spark, folder).collect()}
        assert valid == expected_valid and rejects == expected_rejects, folder

"""Loading dated folders of files that the test writes itself."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import pathlib
import tempfile

from paddock.plans.history_jobs import merge_json_feed

# made-up texts with every character that file formats treat specially
ODD_TEXTS = [' led by a space', 'a "quoted" name, with comma', "two\nlines", "Zoë\\", "", "\\N", "trailing "]


def write(path, write_rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        write_rows(f)


def test_untyped_feed_is_merged_by_name(spark):
    """Made-up days: quoted ids, missing fields and texts that look like other types."""
    root = tempfile.mkdtemp(prefix="feed-")
    for day, rows in {"2021-03-01": [{"driverId": 1, "name": {"forename": "007"}}, {"name": {}, "driverId": 2}],
                      "2021-03-02": [{"driverId": "1", "dob": "1990-01-02", "name": {"surname": "2020-01-01", "forename": ""}},
                                     {"driverId": "3", "dob": "soon", "name": {"forename": " a\n\"b\" "}}]}.items():
        write(f"{root}/batch_date={day}/part.json", lambda f: f.writelines(json.dumps(row) + "\n" for row in rows))
    first, second = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    assert sorted(map(tuple, merge_json_feed(spark, root).collect())) == [
        (1, dt.date(1990, 1, 2), "", "2020-01-01", first, second), (2, None, None, None, first, None),
        (3, None, ' a\n"b" ', None, second, None)]

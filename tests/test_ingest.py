"""Tests for CSV ingestion. All files, including the corrupt ones, are synthetic."""

import os
import random
import re

import pyarrow as pa
import pytest

from earnmark.datasets import BRAND_MAPPING, CLICKS, DEALS
from earnmark.sources import file_tasks
from tests.support import (
    write_landing_files,
)


def random_csv_text(rng: random.Random) -> str:
    fields = [
        "",
        "a",
        " é ",
        "NULL",
        '""',
        '"a,b"',
        '"x""y"',
        '"1\r\n2\r"',
        'a"\n"b',
        '""""',
        "\\",
    ]
    lines = [",".join(rng.choices(fields, k=2)) for _ in range(rng.randint(0, 6))]
    text = "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
    offset = rng.randint(0, len(text))
    corrupted = text[:offset] + rng.choice('",\n') + text[offset:]
    return rng.choice([text, text, text[:offset], corrupted])


def test_file_listing_respects_batch_size(inbox, monkeypatch):
    monkeypatch.setattr(file_tasks, "FILES_PER_BATCH", 4)
    write_landing_files(
        inbox, {f"voluum/{n % 2 * 'old/'}{n}.csv": "" for n in range(10)}
    )
    folders = [pa.record_batch({"folder": ["voluum"]})]
    batches = file_tasks.list_folders(inbox.as_uri(), True, folders)
    assert [len(batch) for batch in batches] == [4, 4, 2]

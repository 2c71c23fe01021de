"""Tests for the documented entry points: the CLI and the README example."""

import base64
import hashlib
import html
import re
from pathlib import Path

import pyarrow.parquet as pq

from tallyfit.llm import __main__ as command_line
from tallyfit.llm import jobs
from tallyfit.llm.tokenizing import get_tokenizer_path
from tallyfit.sources.tables import read_table


def read_sample_pages(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()


def test_cli_archives_pages_and_writes_index(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_args = [
        "--folder",
        str(tmp_path / "archives"),
        "--output",
        str(tmp_path / "index"),
    ]
    command_line.main(["archive_pages", "--data", small_dir, *output_args])
    assert list(tmp_path.glob("archives/*.warc.gz"))
    index = sorted(spark.read.parquet(str(tmp_path / "index")).collect())
    for row, page in zip(index, read_sample_pages(small_dir), strict=True):
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row[:3] == (page["page_id"], len(payload), digest)


def test_extract_main_text_returns_article_text(spark, small_dir):
    actual = sorted(jobs.extract_main_text(spark, small_dir).collect())
    for row, page in zip(actual, read_sample_pages(small_dir), strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        assert row == (page["page_id"], page["url"], text, len(text))


def test_readme_example_converts_pages_to_token_sequences(spark, small_dir):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "pages": read_table(spark, small_dir, "pages"),
        "labelled": read_table(spark, small_dir, "documents"),
        "tokenizer_path": get_tokenizer_path(jobs.BYTE_TOKENIZER),
    }
    exec(next(example for example in examples if "tallyfit.llm" in example), namespace)
    assert [len(row.ids) for row in namespace["batches"].collect()].count(2048) > 3

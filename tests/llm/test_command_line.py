"""Tests that run each corpus operator through the CLI."""

import gzip

from leadlens.llm.__main__ import main
from leadlens.llm.tables import SCHEMAS
from leadlens.llm.tokenizing import tokenizer_path
from leadlens.runtime import map_concurrently
from leadlens.sources.tables import table_path
from tests.support import write_parquet_file


def test_each_command_writes_its_result(spark, tiny_dir, tmp_path):
    docs_path, labels_path, pages_path, embeddings_path = (
        table_path(tiny_dir, name) for name in SCHEMAS
    )
    outcomes_path = write_parquet_file(
        tmp_path / "outcomes.parquet", "url string, bad boolean", []
    )
    commands = {
        "languages": ([docs_path], [], "lang_pred = 'de'"),
        "quality": ([docs_path, labels_path], [], "predicted = 0"),
        "near-duplicates": ([docs_path], ["--words", "3"], "NOT kept"),
        "mix": (
            [docs_path],
            ["src1=2", "src2=1", "--budget", "0.1"],
            "source = 'src2'",
        ),
        "pack": (
            [docs_path, tokenizer_path("byte_bpe_50k.json")],
            ["--end-id", "50256"],
            "length = 2048",
        ),
        "licenses": ([docs_path], [], "dice = 1"),
        "urls": (
            [pages_path, outcomes_path],
            ["--block", "example.net/en/"],
            "verdict = 'block'",
        ),
        "neighbours": ([embeddings_path, embeddings_path], ["-k", "7"], "rank = 7"),
        "embedding-duplicates": ([embeddings_path], ["--within", "label"], "kept"),
    }

    def run_and_count_matches(name):
        inputs, options, condition = commands[name]
        main([name, *inputs, str(tmp_path / name), *options])
        return spark.read.parquet(str(tmp_path / name)).filter(condition).count()

    assert all(map_concurrently(spark, run_and_count_matches, commands))


def test_warc_command_normalises_archives(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 2)
    )
    main(["warc", str(tmp_path / "raw"), str(tmp_path / "out")])
    assert len((tmp_path / "out" / "a.warc.gz.idx").read_text().splitlines()) == 2

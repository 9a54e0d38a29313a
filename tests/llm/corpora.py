"""Small test corpora. All texts, pages, labels and vectors are synthetic."""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from millwatch.llm.tokens import resolve_tokenizer_path

_COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

# Column names the operators use internally, added to every table to expose name collisions.
COLLIDING_COLUMNS = (
    "key row size draw fingerprint root lines dropped n_lines ids length offset piece start count found score "
    "weight target copies payload digest vector cell shard truth words batch_no range rank content"
).split()

_SYLLABLES = {
    "xx": "ka ri to mu ne sa po li".split(),
    "yy": "sch ung ber eit öf ach ßen dür".split(),
    "ru": "на ко ри ст ва ель про жи".split(),
}


@dataclass(frozen=True)
class Corpus:
    path: Path

    @classmethod
    def build(cls, path: Path, **tables: list[tuple]) -> Corpus:
        """Write each table as three Parquet files with ``COLLIDING_COLUMNS`` added. Omitted tables are empty."""
        for name, columns in _COLUMNS.items():
            schema = pa.schema(
                list((columns | dict.fromkeys(COLLIDING_COLUMNS, "string")).items())
            )
            rows = [
                dict(zip(columns, row)) | dict.fromkeys(COLLIDING_COLUMNS, "extra")
                for row in tables.get(name, [])
            ]
            table_dir = path / f"{name}.parquet"
            table_dir.mkdir(parents=True)
            for part in range(3 if rows else 1):
                pq.write_table(
                    pa.Table.from_pylist(rows[part::3], schema),
                    table_dir / f"{part}.parquet",
                )
        return cls(path)

    @property
    def dir(self) -> str:
        return str(self.path)

    def rows(self, name: str = "documents") -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(self.path / f"{name}.parquet").to_pylist()
        ]

    def sql(self, query: str) -> list[tuple]:
        conn = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
        for name, columns in _COLUMNS.items():
            conn.from_arrow(
                pq.read_table(self.path / f"{name}.parquet", columns=list(columns))
            ).create(name)
        return conn.sql(query).fetchall()


def generate_text(rng: random.Random, n_words: int, lang: str = "xx") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows and ids, empty and long texts, and skewed groups."""
    rng = random.Random(11)
    footer = "All rights reserved by nobody."
    langs = ["xx", "xx", "yy", "ru"]
    texts = [
        (
            f"{generate_text(rng, 40, lang)}.\n{generate_text(rng, 30, lang)}\n{footer}",
            lang,
        )
        for lang in langs * 12
    ]
    original = generate_text(rng, 600)
    texts += [(original, "xx")] * 20 + [
        (f"{original} {generate_text(rng, n)}", "xx") for n in range(1, 25)
    ]
    texts += [
        (generate_text(rng, 70_000, "yy"), "yy"),
        ("a repeated line\n" * 3000, None),
        ("A REPEATED LINE", None),
    ]
    edge_cases = [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "123 456 !?",
        "one",
        "One  TWO\x0bthree",
        "🙂 🙂",
        "ไทยเป็นภาษา",
        "x" * 9000,
    ]
    edge_cases += [f" {footer.upper()}\r\n{footer}\n\nshort\nshort"]
    edge_cases += ["ééééééééé\nÉÉÉÉÉÉÉÉÉÉ", "ééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ"]
    edge_cases += [
        "no\u00a0break \u2003wide <|endoftext|> it's\x00 e\u0301 .",
        "one two three",
    ]
    texts += [(text, None) for text in edge_cases]
    ids = rng.sample(range(-50, 10_000), len(texts) - 1) + [2**62 + 1]
    sources = ["hot", "hot", "hot", "a", "B", "é", "🙂", "～", None]
    docs = [
        (doc_id, text, lang, rng.choice(sources), text and len(text) or None)
        for doc_id, (text, lang) in zip(ids, texts)
    ]
    docs += [
        docs[0],
        docs[0],
        (docs[1][0], *docs[2][1:]),
        (None,) * 5,
        (20_000, "", "xx", "nothing", 0),
    ]
    docs += [
        (None, f"{generate_text(rng, 50)}\nonly in rows without an id", "xx", "a", None)
        for _ in range(2)
    ]

    large = "<p>é</p>" * 200
    exact = "x" * 1000
    small = "x" * 999
    htmls = [large] * 30 + [
        exact,
        exact,
        small,
        small,
        None,
        None,
        "",
        "WARC/1.1\r\n\r\n" * 100,
        generate_text(rng, 300_000),
    ]
    htmls += [generate_text(rng, 300) for _ in range(10)] * 2
    urls = [
        "https://www.example.org/a/",
        "http://example.org/a",
        "http://b.example.org/?y=1&x=2#top",
        None,
        "bad\r\né",
    ]
    pages = [
        (page_id, rng.choice(urls), html)
        for page_id, html in zip(rng.sample(range(-9, 999), len(htmls)), htmls)
    ]
    pages += [
        (None, None, large),
        (None, None, None),
        (1000, urls[0], exact),
        (1000, urls[0], exact),
        pages[0],
    ]

    vectors = [
        [rng.gauss(i % 3, 1) * (1 + i % 4) for _ in range(9)] for i in range(300)
    ]
    vectors[100:200] = [vectors[7]] * 100
    embeddings = list(enumerate(vectors, start=-40))
    invalid_vectors = [
        None,
        [],
        [0.0] * 9,
        [None] + [9.0] * 8,
        [math.nan] + [9.0] * 8,
        [math.inf] * 9,
        [9.0] * 8,
    ]
    embeddings += [
        (400 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)
    ] + [embeddings[0], (None, [9.0] * 9)]

    labels = [
        (doc[0], rng.choice([0, 1, 1, None]), int(doc[2] == "ru")) for doc in docs
    ] + [(ids[0], None, None)]
    return {
        "documents": docs,
        "labels": labels + [(-999, 1, 1)],
        "pages": pages,
        "embeddings": embeddings,
    }


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def ids_of(text: str | None, tokenizer_name: str, eos_id: int) -> list[int]:
    return [
        *tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())
